WITH earlier AS (FROM policy_book WHERE loaded_at < TIMESTAMP '2024-10-01'),
old_state AS (WITH ${chains_of: earlier, corrected_name} FROM chains),
new_state AS (WITH ${chains} FROM chains)
SELECT row_id, if(old_state.renewed_flag IS NULL, 'inserted', 'updated') AS change_type,
       old_state.renewed_flag AS previous_flag, new_state.renewed_flag, new_state.initial_policy_no
FROM new_state LEFT JOIN old_state USING (row_id)
WHERE old_state.renewed_flag IS DISTINCT FROM new_state.renewed_flag
   OR old_state.initial_policy_no IS DISTINCT FROM new_state.initial_policy_no
