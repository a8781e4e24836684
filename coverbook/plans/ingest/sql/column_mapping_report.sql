WITH RECURSIVE ${sheet_columns},
${aliases},
mapped AS (
    SELECT sheet_id, column_no, column_name,
           coalesce((SELECT canonical_name FROM aliases
                     WHERE list_contains(others, column_name)
                       AND (feed = 'base' OR column_name <> 'office_name')),
                    column_name) AS canonical_name
    FROM sheet_columns
    WHERE feed IN ('base', 'pr')
)
SELECT *,
       canonical_name <> column_name AS renamed,
       count(*) OVER (PARTITION BY sheet_id, canonical_name) > 1 AS collides,
       (SELECT count(*) FROM sheet_rows
        WHERE sheet_rows.sheet_id = mapped.sheet_id AND cells[column_no + 1] <> '') AS filled_cells
FROM mapped
