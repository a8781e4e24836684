SELECT month_start::DATE AS month_start, state, count(*) AS policies,
       count(DISTINCT corrected_chassis_no) AS vehicles,
       ${finite_sum: vehicle_idv} AS insured_value
FROM policy_book,
     unnest(generate_series(date_trunc('month', policy_start_date)::TIMESTAMP,
                            TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS months(month_start)
WHERE months.month_start BETWEEN policy_start_date AND policy_end_date
GROUP BY ALL
