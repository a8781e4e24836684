WITH counted AS (
    SELECT column_name, value, count(*) AS uses
    FROM stage_base UNPIVOT (value FOR column_name IN (
        insured_name, reg_no, chassis_number, enginenumber, model_name, new_branch_name__2))
    GROUP BY ALL
)
SELECT column_name, ${cleaned: value} AS cleaned_value, count(*) AS spellings,
       sum(uses)::BIGINT AS row_count,
       first(value ORDER BY uses DESC, value) AS commonest_spelling, max(uses) AS commonest_rows
FROM counted
GROUP BY ALL
HAVING count(*) >= 2
