WITH ${chains}
SELECT cleaned_new_branch_name, renewed_flag, count(*) AS policies,
       ${finite_sum: total_premium_payable} AS premium,
       count(*) / sum(count(*)) OVER (PARTITION BY cleaned_new_branch_name) AS branch_share
FROM neighbours
GROUP BY cleaned_new_branch_name, renewed_flag
