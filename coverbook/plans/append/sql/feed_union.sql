WITH ${stacked},
trimmed AS (SELECT *, ${trimmed: month_text} AS written FROM stacked)
SELECT feed, row_id, file_source, booked,
       (${booking_date: written})::VARCHAR AS formatted_month,
       concat(policy_no, '_', policy_start_date::DATE, '_', policy_end_date::DATE) AS policy_key
FROM trimmed
