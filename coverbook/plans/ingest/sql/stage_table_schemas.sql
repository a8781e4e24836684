WITH RECURSIVE ${sheet_columns},
cells AS (
    SELECT sheet_id, column_no, column_name, row_no, nullif(cells[column_no + 1], '') AS cell
    FROM sheet_columns LEFT JOIN sheet_rows USING (sheet_id)
)
SELECT sheet_id, column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN count(cell) = count(row_no)
             AND bool_and(regexp_full_match(cell, '[+-]?[0-9]+')
                          AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(${is_decimal: cell}) FILTER (cell IS NOT NULL) THEN 'double'
            WHEN count(cell) = count(row_no) AND bool_and(cell IN ('TRUE', 'FALSE')) THEN 'boolean'
            WHEN bool_and(length(cell) = 19 AND ${date: cell} IS NOT NULL) FILTER (cell IS NOT NULL)
                THEN 'timestamp'
            ELSE 'string'
       END AS column_type,
       count(cell) AS filled_cells,
       count(row_no) - count(cell) AS blank_cells
FROM cells
GROUP BY ALL
