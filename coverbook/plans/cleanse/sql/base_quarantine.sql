WITH ${judged_base}
SELECT policy_no, total_premium_payable, policy_start_date, policy_end_date, removal_reason
FROM judged_base
WHERE removal_reason IS NOT NULL
