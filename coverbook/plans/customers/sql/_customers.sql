identified AS (
    SELECT *, coalesce(cleaned_new_branch_name, '') AS branch,
           corrected_name || '_' || branch AS customer_id_base,
           CASE WHEN corrected_name IS NOT NULL
                THEN (1000000 + dense_rank() OVER (ORDER BY customer_id_base))::VARCHAR
           END AS own_customer_id,
           year(policy_start_date)::INTEGER AS start_year
    FROM policy_book
),
customers AS (FROM identified WHERE corrected_name IS NOT NULL)
