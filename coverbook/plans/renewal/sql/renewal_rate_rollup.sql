WITH ${chains},
expiries AS (
    SELECT *, date_trunc('month', policy_end_date)::DATE AS expiry_month,
           CASE WHEN NOT renewed THEN total_premium_payable END AS lost
    FROM neighbours
    WHERE policy_end_date <= TIMESTAMP '2025-01-01'
)
SELECT (3 - grouping(expiry_month) - grouping(state) - grouping(cleaned_new_branch_name))::INTEGER
           AS depth,
       expiry_month, state, cleaned_new_branch_name, count(*) AS expired,
       count(*) FILTER (expiries.renewed) AS renewed,
       avg(expiries.renewed::INTEGER) AS renewal_rate,
       ${finite_sum: lost} AS lapsed_premium
FROM expiries
GROUP BY ROLLUP (expiry_month, state, cleaned_new_branch_name)
HAVING count(*) > 0
