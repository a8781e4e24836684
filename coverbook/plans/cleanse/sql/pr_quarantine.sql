WITH ${judged_pr}
SELECT coalesce(policy_no, stored_no) AS policy_no, net_premium, policy_issue_date,
       policy_start_date, policy_end_date, removal_reason
FROM judged_pr
WHERE removal_reason IS NOT NULL
