WITH ${checked_pr}
SELECT date_trunc('week', loaded_at)::DATE AS week_start, count(*) AS received_rows,
       count(failure) AS invalid_rows,
       count(*) FILTER (failure IS NULL AND loaded_at > policy_start_date + INTERVAL 30 DAY)
           AS late_rows,
       coalesce(sum(net_premium) FILTER (failure IS NULL), 0) AS valid_premium
FROM checked_pr
GROUP BY ALL
