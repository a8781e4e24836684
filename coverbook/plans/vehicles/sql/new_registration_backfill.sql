SELECT own.row_id, later.cleaned_veh_reg_no AS filled_reg_no, later.row_id AS source_row_id,
       ${days: own.policy_start_date, later.policy_start_date} AS days_until_known
FROM policy_book AS own
LEFT JOIN policy_book AS later
       ON later.corrected_chassis_no = own.corrected_chassis_no
      AND later.policy_start_date >= own.policy_start_date
      AND later.cleaned_veh_reg_no NOT IN ('', 'new', 'none', 'nan')
WHERE own.cleaned_veh_reg_no = 'new'
QUALIFY row_number() OVER (PARTITION BY own.row_id
                           ORDER BY later.policy_start_date, later.row_id) = 1
