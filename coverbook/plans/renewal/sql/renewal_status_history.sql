WITH snapshots AS (
    SELECT *, unnest(generate_series(date_trunc('month', loaded_at) + INTERVAL 1 MONTH,
                                     TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS snapshot
    FROM policy_book
),
neighbours AS (
    SELECT *, lead(policy_start_date) OVER holding AS next_start
    FROM snapshots
    WINDOW holding AS (
        PARTITION BY snapshot, corrected_chassis_no, corrected_name,
                     CASE WHEN corrected_chassis_no IS NULL OR corrected_name IS NULL THEN row_id END
        ORDER BY policy_start_date, policy_end_date, policy_no, row_id)
),
changes AS (
    SELECT row_id, snapshot::DATE AS valid_from,
           CASE WHEN ${days: policy_end_date, next_start} BETWEEN 0 AND 5 THEN 1
                WHEN policy_end_date > snapshot THEN 2 ELSE 0 END AS renewed_flag
    FROM neighbours
    QUALIFY renewed_flag IS DISTINCT FROM lag(renewed_flag) OVER (PARTITION BY row_id ORDER BY snapshot)
)
SELECT row_id, valid_from, lead(valid_from) OVER (PARTITION BY row_id ORDER BY valid_from) AS valid_to,
       renewed_flag
FROM changes
