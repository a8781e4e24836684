WITH cells AS (
    SELECT 'stage_base' AS table_name, column_name, ${trimmed: value} AS written
    FROM stage_base UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        policy_start_date, policy_end_date))
    UNION ALL
    SELECT 'stage_pr', column_name, ${trimmed: value}
    FROM stage_pr UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        policy_issue_date, policy_start_date, policy_end_date))
),
parsed AS (SELECT *, ${date: written} AS parsed FROM cells)
SELECT table_name, column_name, CASE
           WHEN coalesce(written, '') = '' THEN 'missing'
           WHEN parsed IS NULL THEN 'unparsable'
           WHEN length(written) = 19 THEN 'yyyy-MM-dd HH:mm:ss'
           WHEN written[5] = '-' THEN 'yyyy-MM-dd'
           WHEN written[:5] = strftime(parsed, '%m/%d') THEN 'MM/dd/yyyy'
           WHEN written[:5] = strftime(parsed, '%d/%m') THEN 'dd/MM/yyyy'
           WHEN written[:5] = strftime(parsed, '%m-%d') THEN 'MM-dd-yyyy'
           ELSE 'dd-MM-yyyy'
       END AS date_format,
       count(*) AS row_count,
       count(*) FILTER (written[3] IN ('/', '-')
                        AND try_strptime(written, ['%d/%m/%Y', '%d-%m-%Y']) <> parsed)
           AS ambiguous_rows,
       min(parsed) AS earliest, max(parsed) AS latest
FROM parsed
GROUP BY ALL
