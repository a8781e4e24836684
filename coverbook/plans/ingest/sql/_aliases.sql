aliases(canonical_name, others) AS (
    VALUES ('policy_no', ['policy_no.', 'policy_number']),
           ('total_tp_premium', ['net_tp_premium_/_war_&_srcc']),
           ('total_od_premium', ['net_od_premium']),
           ('model', ['model_name']),
           ('manufacturer', ['manufacturer/make', 'make_name']),
           ('model_variant', ['variant']),
           ('vehicle_age', ['age']),
           ('veh_reg_no', ['reg_no']),
           ('chassis_no', ['chassis_number']),
           ('previous_year_ncb_percentage', ['previous_year_ncb_%', 'ncb_%_previous_year']),
           ('new_branch_name_2', ['new_branch_name__2', 'location', 'office_name']),
           ('new_vertical', ['system_channel', 'channel']),
           ('engine_no', ['engine_number', 'enginenumber']),
           ('business_type', ['biztype']),
           ('vehicle_idv', ['sum_insured', 'total_sum_insured']),
           ('product_name_2', ['product_name__2']),
           ('before_gst_add_on_gwp', ['before_gst_add-on_gwp', 'add_on_cover_premium']),
           ('ncb_amount', ['current_year_ncb_amount']),
           ('applicable_discount_with_ncb', ['current_year_ncb_%']),
           ('state', ['state2']),
           ('insured_name', [])
)
