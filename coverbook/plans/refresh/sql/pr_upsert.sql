WITH ${checked_pr}
SELECT policy_no, policy_start_date, policy_end_date, policy_issue_date, net_premium, loaded_at,
       CASE WHEN min(loaded_at) OVER term >= TIMESTAMP '2024-01-01' THEN 'inserted'
            WHEN loaded_at >= TIMESTAMP '2024-01-01' THEN 'updated'
            ELSE 'unchanged'
       END AS change_type
FROM checked_pr
WHERE failure IS NULL
WINDOW term AS (PARTITION BY policy_no, policy_start_date, policy_end_date)
QUALIFY row_number() OVER (
    term ORDER BY policy_issue_date DESC NULLS LAST, net_premium DESC, loaded_at) = 1
