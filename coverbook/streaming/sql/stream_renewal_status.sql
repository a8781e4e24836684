WITH ${chains}
SELECT corrected_chassis_no, corrected_name, count(*) AS policies,
       count(*) FILTER (renews) AS renewals,
       last(row_id ORDER BY place) AS latest_row_id,
       last(initial_policy_no ORDER BY place) AS initial_policy_no,
       if(last(policy_end_date ORDER BY place) > TIMESTAMP '2025-01-01', 'open', 'lapsed') AS status
FROM chains
WHERE corrected_chassis_no IS NOT NULL AND corrected_name IS NOT NULL
GROUP BY ALL
