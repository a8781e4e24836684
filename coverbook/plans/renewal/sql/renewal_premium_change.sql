WITH ${chains},
pairs AS (
    SELECT year(next_start)::INTEGER AS renewal_year, expiring.product_name_2,
           expiring.total_premium_payable AS before, renewal.total_premium_payable AS after
    FROM neighbours AS expiring JOIN policy_book AS renewal ON renewal.row_id = next_row_id
    WHERE renewed
)
SELECT renewal_year, product_name_2, count(*) AS renewals,
       count(*) FILTER (after > before) AS increases,
       sum(before) AS old_premium, sum(after) AS new_premium, median(after / before) AS median_ratio
FROM pairs
WHERE isfinite(before) AND before > 0 AND isfinite(after) AND after > 0
GROUP BY ALL
