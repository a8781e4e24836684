WITH ${stacked},
keyed AS (
    SELECT *, ${vehicle_key: cleaned_chassis_no, cleaned_engine_no} AS vehicle_key
    FROM stacked
    WHERE cleaned_chassis_no IS DISTINCT FROM ''
),
covers AS (
    SELECT *, vehicle_key IS NOT NULL AND row_number() OVER (
        PARTITION BY vehicle_key, policy_start_date, policy_end_date
        ORDER BY cleaned_insured_name, feed, policy_no, row_id) > 1 AS repeats_cover
    FROM keyed
)
SELECT feed, row_id, vehicle_key, CASE
    WHEN repeats_cover THEN 'duplicate_chassis'
    WHEN policy_no IS NOT NULL AND row_number() OVER (
        PARTITION BY repeats_cover, policy_no, policy_start_date, policy_end_date
        ORDER BY vehicle_key, feed, row_id) > 1 THEN 'duplicate_policy'
    ELSE 'kept'
END AS outcome
FROM covers
