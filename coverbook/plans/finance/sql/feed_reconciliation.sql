WITH base AS (${feed_terms: history_base}),
pr AS (${feed_terms: history_pr})
SELECT policy_no, policy_start_date, policy_end_date,
       coalesce(base.reports, 0) AS base_rows, coalesce(pr.reports, 0) AS pr_rows,
       base.premium AS base_premium, pr.premium AS pr_premium,
       CASE WHEN pr.reports IS NULL THEN 'base_only'
            WHEN base.reports IS NULL THEN 'pr_only'
            WHEN (base.premium IS NULL) <> (pr.premium IS NULL)
              OR abs(base.premium - pr.premium) > 0.005 THEN 'premium_differs'
            WHEN base.chassis IS DISTINCT FROM pr.chassis THEN 'chassis_differs'
            ELSE 'agrees'
       END AS status
FROM base FULL JOIN pr USING (policy_no, policy_start_date, policy_end_date)
