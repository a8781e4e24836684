headers AS (
    SELECT sheet_id, feed, n - 1 AS column_no, coalesce(headers[n], 'Unnamed: ' || (n - 1)) AS header
    FROM workbook_sheets, unnest(generate_series(1, len(headers))) AS places(n)
),
normalised AS (
    SELECT sheet_id, feed, column_no::INTEGER AS column_no,
           lower(regexp_replace(replace(${trimmed: header}, ' ', '_'), '[()\[\]{}]', '', 'g')) AS name
    FROM headers
),
naming(sheet_id, taken) AS (
    SELECT sheet_id, []::VARCHAR[] FROM workbook_sheets
    UNION ALL
    SELECT sheet_id, list_append(taken, list_filter(
               [name] || list_transform(generate_series(1, len(taken)), lambda n: name || '_' || n),
               lambda candidate: NOT list_contains(taken, candidate))[1])
    FROM naming JOIN normalised USING (sheet_id)
    WHERE column_no = len(taken)
),
sheet_columns AS (
    SELECT sheet_id, feed, column_no, taken[-1] AS column_name
    FROM normalised JOIN naming USING (sheet_id)
    WHERE len(taken) = column_no + 1
)
