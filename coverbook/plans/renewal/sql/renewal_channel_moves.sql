WITH ${chains}
SELECT expiring.new_vertical AS from_channel, renewal.new_vertical AS to_channel,
       count(*) AS renewals,
       count(*) FILTER (expiring.cleaned_new_branch_name
                        IS DISTINCT FROM renewal.cleaned_new_branch_name) AS branch_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY expiring.new_vertical) AS share
FROM neighbours AS expiring JOIN policy_book AS renewal ON renewal.row_id = next_row_id
WHERE renewed
GROUP BY expiring.new_vertical, renewal.new_vertical
