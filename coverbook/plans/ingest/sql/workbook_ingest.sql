WITH sized AS (
    SELECT sheet_id, file_name, sheet_no, len(headers)::INTEGER AS column_count,
           regexp_replace(file_name, '\.[^./]*$', '') || '_' || replace(lower(sheet_name), ' ', '_')
               AS table_name,
           count(row_no) AS row_count,
           max(len(cells)) AS widest,
           sum(len(list_filter(cells, lambda cell: cell <> '')))::BIGINT AS filled
    FROM workbook_sheets LEFT JOIN sheet_rows USING (sheet_id)
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE
        WHEN contains(file_name, '/') OR file_name[-5:] NOT IN ('.xlsx', '.xlsb') THEN 'ignored'
        WHEN EXISTS (FROM sized AS earlier
                     WHERE earlier.file_name = own.file_name AND earlier.sheet_no < own.sheet_no
                       AND earlier.column_count > 0 AND earlier.widest > earlier.column_count)
            THEN 'skipped'
        WHEN row_count = 0 OR column_count = 0 THEN 'empty'
        WHEN widest > column_count THEN 'failed'
    END AS obstacle
    FROM sized AS own
),
statuses AS (
    SELECT *, coalesce(obstacle, CASE
        WHEN EXISTS (FROM judged AS later
                     WHERE later.table_name = own.table_name AND later.sheet_id > own.sheet_id
                       AND later.obstacle IS NULL)
        THEN 'replaced' ELSE 'loaded' END) AS status
    FROM judged AS own
)
SELECT sheet_id, table_name, status, row_count, column_count,
       CASE status WHEN 'loaded' THEN row_count END AS stored_rows,
       CASE status WHEN 'loaded' THEN filled END AS stored_values
FROM statuses
