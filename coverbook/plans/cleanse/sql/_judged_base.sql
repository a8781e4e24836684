base_text AS (
    SELECT *, row_number() OVER (PARTITION BY stage_base) AS copy_no,
           coalesce(new_branch_name__2, office_name) AS branch,
           ${trimmed: total_premium_payable} AS premium_text,
           ${trimmed: policy_start_date} AS start_text,
           ${trimmed: policy_end_date} AS end_text
    FROM stage_base
),
base_parsed AS (
    SELECT copy_no, policy_number AS policy_no,
           ${amount: premium_text} AS total_premium_payable,
           ${date: start_text} AS policy_start_date,
           ${date: end_text} AS policy_end_date,
           ${cleaned: chassis_number} || '_' || ${cleaned: enginenumber} AS chassis_engine_no,
           ${cleaned: chassis_number} AS cleaned_chassis_no,
           ${cleaned: enginenumber} AS cleaned_engine_no,
           ${cleaned: insured_name} AS cleaned_insured_name,
           ${cleaned: reg_no} AS cleaned_veh_reg_no,
           ${cleaned: branch} AS cleaned_new_branch_name,
           ${cleaned: model_name} AS cleaned_model
    FROM base_text
),
base_checked AS (
    SELECT * EXCLUDE (copy_no), CASE
        WHEN copy_no > 1 THEN 'Duplicate row'
        WHEN coalesce(total_premium_payable, 0) <= 0 THEN 'Invalid total_premium_payable'
        WHEN policy_start_date IS NULL OR policy_end_date IS NULL
            THEN 'Invalid policy_start_date/policy_end_date'
    END AS failure
    FROM base_parsed
),
judged_base AS (
    SELECT * EXCLUDE (failure), coalesce(failure, CASE
        WHEN policy_no IS NOT NULL AND row_number() OVER (
            PARTITION BY failure, policy_no
            ORDER BY total_premium_payable DESC, policy_start_date DESC, policy_end_date DESC,
                     chassis_engine_no, cleaned_chassis_no, cleaned_engine_no, cleaned_insured_name,
                     cleaned_veh_reg_no, cleaned_new_branch_name, cleaned_model) > 1
        THEN 'Duplicate policy, keeping highest premium' END) AS removal_reason
    FROM base_checked
)
