WITH ${chains}
SELECT row_id, renewed_flag,
       CASE WHEN renewed THEN next_start END AS renewed_policy_date,
       CASE WHEN renewed THEN gap_days END AS policy_renew_days_difference,
       CASE WHEN renews THEN previous_no END AS old_policy_no,
       initial_policy_no,
       coalesce(CASE WHEN renews THEN first_value(CASE WHEN renewed THEN policy_no END IGNORE NULLS)
                    OVER (PARTITION BY holding_id ORDER BY place
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END,
                policy_no) AS legacy_initial_policy_no
FROM chains
