WITH ${judged_base},
${judged_pr},
judged AS (
    SELECT 'base' AS feed, removal_reason AS reason FROM judged_base
    UNION ALL
    SELECT 'pr', removal_reason FROM judged_pr
),
steps(feed, step_no, removal_reason) AS (
    VALUES ('base', 1, 'Duplicate row'),
           ('base', 2, 'Invalid total_premium_payable'),
           ('base', 3, 'Invalid policy_start_date/policy_end_date'),
           ('base', 4, 'Duplicate policy, keeping highest premium'),
           ('pr', 1, 'Invalid policy number'),
           ('pr', 2, '`nop` != 1'),
           ('pr', 3, 'Invalid total_premium'),
           ('pr', 4, 'Invalid policy dates'),
           ('pr', 5, 'Policy duration <= 10 months'),
           ('pr', 6, 'Duplicate policy, keeping latest issue date')
),
exits AS (
    SELECT judged.feed, coalesce(step_no, 99) AS exit_step
    FROM judged LEFT JOIN steps ON judged.feed = steps.feed AND reason = removal_reason
)
SELECT feed, step_no, removal_reason,
       count(*) FILTER (exit_step >= step_no) AS rows_before,
       count(*) FILTER (exit_step = step_no) AS rows_removed,
       count(*) FILTER (exit_step > step_no) AS rows_after
FROM steps LEFT JOIN exits USING (feed)
GROUP BY ALL
