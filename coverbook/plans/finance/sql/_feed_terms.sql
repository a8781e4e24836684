SELECT policy_no, policy_start_date, policy_end_date, count(*) AS reports,
       first(if(isfinite(total_premium_payable), total_premium_payable, NULL) ORDER BY row_id)
           AS premium,
       first(cleaned_chassis_no ORDER BY row_id) AS chassis
FROM $1
WHERE policy_no IS NOT NULL AND policy_start_date IS NOT NULL AND policy_end_date IS NOT NULL
GROUP BY ALL
