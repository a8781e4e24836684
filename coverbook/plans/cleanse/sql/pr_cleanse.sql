WITH ${judged_pr}
SELECT policy_no, policy_start_date, policy_end_date, policy_issue_date, net_premium,
       net_premium * 0.18 AS gst, net_premium + gst AS total_premium_payable,
       term_days // 30 AS policy_duration_months, chassis_engine_no, COLUMNS('^cleaned_')
FROM judged_pr
WHERE removal_reason IS NULL
