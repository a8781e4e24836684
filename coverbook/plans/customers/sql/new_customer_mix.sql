WITH ${customers},
labelled AS (
    SELECT *, start_year = min(start_year) OVER customer AS is_new,
           list_contains(list(DISTINCT start_year) OVER customer, start_year - 1) AS continues,
           CASE WHEN is_new THEN total_premium_payable END AS paid_as_new
    FROM customers
    WHERE start_year IS NOT NULL
    WINDOW customer AS (PARTITION BY corrected_name, branch)
)
SELECT branch, start_year,
       count(DISTINCT corrected_name) FILTER (is_new) AS new_customers,
       count(DISTINCT corrected_name) FILTER (continues) AS continuing_customers,
       count(DISTINCT corrected_name) FILTER (NOT is_new AND NOT continues) AS returning_customers,
       count(*) AS policies,
       ${finite_sum: total_premium_payable} AS premium,
       ${finite_sum: paid_as_new} AS new_premium
FROM labelled
GROUP BY ALL
