WITH ${chains}
SELECT row_id, cleaned_new_branch_name, policy_no,
       ${days: TIMESTAMP '2025-01-01', policy_end_date} AS days_left,
       (term_no - 1)::INTEGER AS earlier_renewals,
       row_number() OVER (PARTITION BY cleaned_new_branch_name
                          ORDER BY days_left, term_no DESC, row_id) AS call_order
FROM chains
WHERE renewed_flag = 2 AND policy_end_date <= TIMESTAMP '2025-01-01' + INTERVAL 60 DAY
