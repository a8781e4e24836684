WITH ${customers},
totals AS (
    SELECT branch, corrected_name, count(*) AS policies,
           round(sum(total_premium_payable), 2) AS premium
    FROM customers
    WHERE isfinite(total_premium_payable) AND total_premium_payable > 0
    GROUP BY ALL
)
SELECT branch, (row_number() OVER ranking)::INTEGER AS place, corrected_name, policies, premium,
       premium / sum(premium) OVER (PARTITION BY branch) AS branch_share,
       sum(premium) OVER ranking / sum(premium) OVER (PARTITION BY branch) AS cumulative_share
FROM totals
WINDOW ranking AS (PARTITION BY branch ORDER BY premium DESC, corrected_name)
QUALIFY place <= 10
