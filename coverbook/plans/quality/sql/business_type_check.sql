WITH ${chains},
classed AS (
    SELECT business_type, CASE
        WHEN renews THEN 'renewal'
        WHEN place > 1 THEN 'other_repeat'
        WHEN EXISTS (FROM policy_book AS other
                     WHERE other.corrected_chassis_no = own.corrected_chassis_no
                       AND other.policy_start_date < own.policy_start_date) THEN 'known_vehicle'
        ELSE 'first_seen'
    END AS detected
    FROM neighbours AS own
)
SELECT business_type, detected, count(*) AS policies,
       count(*) / sum(count(*)) OVER (PARTITION BY business_type) AS share
FROM classed
GROUP BY business_type, detected
