WITH ${judged_base}
SELECT * EXCLUDE (removal_reason) FROM judged_base WHERE removal_reason IS NULL
