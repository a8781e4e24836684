WITH ${customers},
counted AS (
    SELECT *, count(new_vertical) OVER (PARTITION BY corrected_name, branch, new_vertical) AS sold
    FROM customers
)
SELECT corrected_name, branch, count(*) AS policies,
       count(DISTINCT corrected_chassis_no) AS vehicles,
       min(policy_start_date) AS first_start, max(policy_end_date) AS last_end,
       ${finite_sum: total_premium_payable} AS premium,
       first(new_vertical ORDER BY sold DESC, new_vertical) AS usual_channel,
       first(policy_no ORDER BY policy_start_date DESC NULLS LAST, row_id DESC) AS latest_policy_no,
       count(*) FILTER (policy_start_date <= TIMESTAMP '2025-01-01'
                        AND policy_end_date > TIMESTAMP '2025-01-01') AS policies_in_force
FROM counted
GROUP BY ALL
