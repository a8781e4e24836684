SELECT row_id, corrected_chassis_no, corrected_name, policy_start_date, policy_end_date, policy_no
FROM policy_book
ORDER BY corrected_chassis_no, corrected_name, policy_start_date, row_id
LIMIT 1000
