${customers},
siblings AS (
    SELECT *, corrected_name AS stored_name,
           corrected_chassis_no IS NOT NULL AND policy_start_date IS NOT NULL
               AND row_number() OVER sale > 1
               AND (policy_end_date IS NULL
                    OR policy_end_date IS DISTINCT FROM lag(policy_end_date) OVER sale) AS inherits,
           lag(own_customer_id) OVER sale AS sibling_id,
           lag(corrected_name) OVER sale AS sibling_name
    FROM identified
    WINDOW sale AS (PARTITION BY corrected_chassis_no, policy_start_date
                    ORDER BY policy_end_date, corrected_name, policy_no, row_id)
),
inherited AS (
    SELECT * REPLACE (if(inherits, sibling_name, stored_name) AS corrected_name),
           if(inherits, sibling_id, own_customer_id) AS inherited_id
    FROM siblings
),
shared_identities AS (
    SELECT *, CASE WHEN corrected_chassis_no IS NULL OR corrected_name IS NULL THEN inherited_id
                   ELSE first_value(inherited_id) OVER (
                       PARTITION BY corrected_chassis_no, corrected_name
                       ORDER BY policy_start_date, policy_end_date, stored_name, policy_no, row_id)
              END AS customer_id
    FROM inherited
)
