WITH ${checked_pr}
SELECT cleaned_new_branch_name AS branch, count(*) AS row_count,
       count(*) FILTER (policy_no IS NULL) AS bad_policy_no,
       count(*) FILTER (nop IS DISTINCT FROM 1) AS bad_nop,
       count(*) FILTER (coalesce(net_premium, 0) <= 0) AS bad_premium,
       count(*) FILTER (term_days IS NULL) AS bad_dates,
       count(*) FILTER (term_days < 330) AS short_term,
       count(*) FILTER (failure IS NULL) AS valid_rows,
       valid_rows / row_count AS valid_share
FROM checked_pr
GROUP BY branch
