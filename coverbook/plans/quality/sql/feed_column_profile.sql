WITH cells AS (
    SELECT 'stage_base' AS table_name, column_name, value
    FROM stage_base UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        policy_number, insured_name, reg_no, chassis_number, enginenumber, make_name, model_name,
        variant, new_branch_name__2, office_name, state2, system_channel, biztype, product_name__2,
        total_premium_payable, policy_start_date, policy_end_date, month_text, booked))
    UNION ALL
    SELECT 'stage_pr', column_name, value
    FROM stage_pr UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        policy_no, insured_name, veh_reg_no, chassis_no, engine_number, manufacturer, model, variant,
        new_branch_name__2, office_name, state2, channel, business_type, product_name_2, net_premium,
        policy_issue_date, policy_start_date, policy_end_date, month_text))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (${cleaned: value} = '') AS blank_values,
       count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_values,
       count(DISTINCT value) AS distinct_values,
       max(length(value))::INTEGER AS max_length
FROM cells
GROUP BY ALL
