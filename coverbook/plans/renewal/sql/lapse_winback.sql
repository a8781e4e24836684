WITH ${chains},
${customers}
SELECT lapsed.row_id, later.row_id AS return_row_id,
       ${days: lapsed.policy_end_date, later.policy_start_date} AS days_away,
       CASE WHEN later.row_id IS NOT NULL
            THEN coalesce(lapsed.corrected_chassis_no = later.corrected_chassis_no, false)
       END AS same_vehicle
FROM neighbours AS lapsed
LEFT JOIN customers AS later
       ON later.corrected_name = lapsed.corrected_name
      AND later.branch = coalesce(lapsed.cleaned_new_branch_name, '')
      AND later.row_id <> lapsed.row_id AND later.policy_start_date >= lapsed.policy_end_date
WHERE lapsed.corrected_name IS NOT NULL AND NOT renewed
  AND lapsed.policy_end_date <= TIMESTAMP '2025-01-01'
QUALIFY row_number() OVER (PARTITION BY lapsed.row_id
                           ORDER BY later.policy_start_date, later.row_id) = 1
