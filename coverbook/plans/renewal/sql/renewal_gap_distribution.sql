WITH ${chains},
counted AS (
    SELECT gap_days, count(*) AS policies
    FROM neighbours
    WHERE policy_end_date <= TIMESTAMP '2025-01-01'
    GROUP BY gap_days
)
SELECT *, (SELECT sum(policies) FROM counted WHERE gap_days BETWEEN 0 AND own.gap_days)
          / (SELECT sum(policies) FROM counted) AS rate_if_allowed
FROM counted AS own
