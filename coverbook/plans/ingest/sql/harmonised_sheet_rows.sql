WITH RECURSIVE ${sheet_columns},
${aliases},
spellings AS (
    SELECT sheet_id, canonical_name, list_position([canonical_name] || others, name) AS precedence,
           min(column_no) AS column_no
    FROM normalised JOIN aliases ON list_contains([canonical_name] || others, name)
    WHERE (feed = 'base' OR name <> 'office_name')
      AND canonical_name IN ('policy_no', 'insured_name', 'veh_reg_no', 'chassis_no', 'engine_no',
                             'model', 'new_branch_name_2')
    GROUP BY ALL
),
chosen AS (
    SELECT sheet_id, row_no, canonical_name,
           arg_min(cells[column_no + 1], precedence) AS cell,
           count(DISTINCT cells[column_no + 1]) > 1 AS conflicts
    FROM sheet_rows JOIN spellings USING (sheet_id)
    WHERE cells[column_no + 1] <> ''
    GROUP BY ALL
),
per_row AS (
    SELECT sheet_id, row_no, map(list(canonical_name), list(cell)) AS found,
           bool_or(conflicts) AS conflicts
    FROM chosen
    GROUP BY ALL
)
SELECT sheet_id, row_no, found['policy_no'] AS policy_no, found['insured_name'] AS insured_name,
       found['veh_reg_no'] AS veh_reg_no, found['chassis_no'] AS chassis_no,
       found['engine_no'] AS engine_no, found['model'] AS model,
       found['new_branch_name_2'] AS new_branch_name_2, coalesce(conflicts, false) AS has_conflict
FROM sheet_rows JOIN workbook_sheets USING (sheet_id) LEFT JOIN per_row USING (sheet_id, row_no)
WHERE feed IN ('base', 'pr')
