stacked AS (
    SELECT 'base' AS feed, * FROM history_base
    UNION ALL BY NAME
    SELECT 'pr' AS feed, *, 'history_pr' AS file_source FROM history_pr
)
