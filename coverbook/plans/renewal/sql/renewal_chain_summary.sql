WITH ${chains}
SELECT first_row_id, initial_policy_no,
       last(policy_no ORDER BY place) AS latest_policy_no,
       first(policy_start_date ORDER BY place) AS chain_start,
       last(policy_end_date ORDER BY place) AS chain_end,
       count(*) AS policies,
       ${finite_sum: total_premium_payable} AS premium,
       coalesce(chain_end > TIMESTAMP '2025-01-01', false) AS is_open
FROM chains
GROUP BY first_row_id, initial_policy_no
