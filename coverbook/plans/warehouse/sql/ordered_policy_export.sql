SELECT row_id,
       row_number() OVER (ORDER BY corrected_chassis_no, corrected_name, policy_start_date, row_id)
           AS line_no,
       corrected_chassis_no, corrected_name, policy_start_date
FROM policy_book
