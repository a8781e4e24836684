${checked_pr},
judged_pr AS (
    SELECT *, coalesce(failure, CASE
        WHEN row_number() OVER (
            PARTITION BY failure, policy_no, policy_start_date, policy_end_date
            ORDER BY policy_issue_date DESC NULLS LAST, net_premium DESC,
                     chassis_engine_no, cleaned_chassis_no, cleaned_engine_no, cleaned_insured_name,
                     cleaned_veh_reg_no, cleaned_new_branch_name, cleaned_model) > 1
        THEN 'Duplicate policy, keeping latest issue date' END) AS removal_reason
    FROM checked_pr
)
