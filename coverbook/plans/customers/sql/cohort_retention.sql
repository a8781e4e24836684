WITH ${customers},
labelled AS (
    SELECT *, first_value(start_year) OVER customer AS cohort_year,
           first_value(new_vertical) OVER customer AS first_channel
    FROM customers
    WHERE start_year IS NOT NULL
    WINDOW customer AS (PARTITION BY corrected_name, branch ORDER BY policy_start_date, row_id)
),
sized AS (
    SELECT *, count(DISTINCT (corrected_name, branch))
                  OVER (PARTITION BY cohort_year, first_channel) AS cohort_size
    FROM labelled
)
SELECT cohort_year, first_channel, start_year - cohort_year AS years_since,
       count(DISTINCT (corrected_name, branch)) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention,
       ${finite_sum: total_premium_payable} AS premium
FROM sized
GROUP BY cohort_year, first_channel, start_year, cohort_size
