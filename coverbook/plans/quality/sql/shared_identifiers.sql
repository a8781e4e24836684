WITH ${stacked}
SELECT column_name, identifier,
       count(DISTINCT nullif(cleaned_insured_name, '')) AS distinct_names,
       count(DISTINCT cleaned_new_branch_name) AS distinct_branches,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM stacked) AS row_share
FROM stacked UNPIVOT (identifier FOR column_name IN (
    cleaned_veh_reg_no, cleaned_chassis_no, cleaned_engine_no))
GROUP BY column_name, identifier
HAVING distinct_names >= 5
