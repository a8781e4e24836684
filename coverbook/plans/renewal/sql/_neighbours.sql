gaps AS (
    SELECT *, row_number() OVER holding AS place,
           first_value(row_id) OVER holding AS holding_id,
           lag(policy_no) OVER holding AS previous_no,
           lag(policy_end_date) OVER holding AS previous_end,
           lead(row_id) OVER holding AS next_row_id,
           lead(policy_start_date) OVER holding AS next_start
    FROM $1
    WINDOW holding AS (
        PARTITION BY corrected_chassis_no, corrected_name,
                     CASE WHEN corrected_chassis_no IS NULL OR corrected_name IS NULL THEN row_id END
        ORDER BY policy_start_date, policy_end_date, $2, policy_no, row_id)
),
neighbours AS (
    SELECT *, ${days: policy_end_date, next_start} AS gap_days,
           coalesce(gap_days BETWEEN 0 AND 5, false) AS renewed,
           coalesce(${days: previous_end, policy_start_date} BETWEEN 0 AND 5, false) AS renews,
           CASE WHEN renewed THEN 1 WHEN policy_end_date > TIMESTAMP '2025-01-01' THEN 2 ELSE 0 END
               AS renewed_flag
    FROM gaps
)
