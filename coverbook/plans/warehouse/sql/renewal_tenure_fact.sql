WITH ${shared_identities},
${chains_of: shared_identities, stored_name},
years AS (
    SELECT customer_id, start_year,
           ${months: min(policy_start_date), max(policy_end_date)} AS months
    FROM shared_identities
    WHERE customer_id IS NOT NULL AND start_year IS NOT NULL
    GROUP BY ALL
),
tenure AS (
    SELECT customer_id, start_year, row_number() OVER so_far = 1 AS is_first,
           CASE WHEN months IS NOT NULL THEN sum(months) OVER so_far END::BIGINT
               AS cumulative_tenure_months
    FROM years
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY start_year)
)
SELECT row_id, corrected_name, customer_id, renewed_flag, initial_policy_no, cumulative_tenure_months,
       round_even(cumulative_tenure_months / 12, 0)::BIGINT AS customer_tenure,
       if(is_first, 'Yes', 'No') AS new_customers
FROM chains LEFT JOIN tenure USING (customer_id, start_year)
