pr_text AS (
    SELECT *, ltrim(${trimmed: policy_no}, '''') AS number_text,
           ${trimmed: net_premium} AS premium_text,
           ${trimmed: policy_issue_date} AS issue_text,
           ${trimmed: policy_start_date} AS start_text,
           ${trimmed: policy_end_date} AS end_text
    FROM stage_pr
),
pr_parsed AS (
    SELECT policy_no AS stored_no, nop, loaded_at,
           CASE WHEN regexp_full_match(number_text, '[0-9]+') THEN number_text END AS policy_no,
           ${date: start_text} AS policy_start_date,
           ${date: end_text} AS policy_end_date,
           ${date: issue_text} AS policy_issue_date,
           ${amount: premium_text} AS net_premium,
           ${cleaned: chassis_no} || '_' || ${cleaned: engine_number} AS chassis_engine_no,
           ${cleaned: chassis_no} AS cleaned_chassis_no,
           ${cleaned: engine_number} AS cleaned_engine_no,
           ${cleaned: insured_name} AS cleaned_insured_name,
           ${cleaned: veh_reg_no} AS cleaned_veh_reg_no,
           ${cleaned: new_branch_name__2} AS cleaned_new_branch_name,
           ${cleaned: model} AS cleaned_model
    FROM pr_text
),
checked_pr AS (
    SELECT *, ${days: policy_start_date, policy_end_date} AS term_days, CASE
        WHEN policy_no IS NULL THEN 'Invalid policy number'
        WHEN nop IS DISTINCT FROM 1 THEN '`nop` != 1'
        WHEN coalesce(net_premium, 0) <= 0 THEN 'Invalid total_premium'
        WHEN term_days IS NULL THEN 'Invalid policy dates'
        WHEN term_days < 330 THEN 'Policy duration <= 10 months'
    END AS failure
    FROM pr_parsed
)
