WITH ${customers},
years AS (
    SELECT corrected_name, branch, start_year,
           min(policy_start_date) AS first_start, max(policy_end_date) AS last_end,
           ${months: first_start, last_end} AS yearly_tenure_months
    FROM customers
    WHERE start_year IS NOT NULL
    GROUP BY corrected_name, branch, start_year
),
running AS (
    SELECT *, CASE WHEN last_end IS NOT NULL THEN sum(yearly_tenure_months) OVER (
                  PARTITION BY corrected_name, branch ORDER BY start_year)
              END::BIGINT AS cumulative_tenure_months
    FROM years
)
SELECT *, cumulative_tenure_months / 12 AS tenure_decimal,
       round_even(tenure_decimal, 0)::BIGINT AS customer_tenure
FROM running
