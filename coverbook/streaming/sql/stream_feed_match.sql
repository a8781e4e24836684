SELECT base.row_id AS base_row_id, pr.row_id AS pr_row_id, policy_no,
       base.cleaned_insured_name IS NOT DISTINCT FROM pr.cleaned_insured_name AS same_name,
       base.cleaned_chassis_no IS NOT DISTINCT FROM pr.cleaned_chassis_no AS same_chassis
FROM history_base AS base
JOIN history_pr AS pr USING (policy_no, policy_start_date, policy_end_date)
