WITH compared AS (
    SELECT d.table_name, h.header, h.file_id, d.column_name AS declared, d.column_name = h.column_name AS feeds,
        levenshtein(replace(d.column_name, '_', ''), replace(h.column_name, '_', '')) AS edits
    FROM header_snake_case h
    JOIN export_files f USING (file_id)
    JOIN declared_columns d ON f.file_name = d.table_name || '.csv'
)
SELECT table_name, header, count(DISTINCT file_id) AS file_count,
    first(declared ORDER BY edits, declared) FILTER (edits <= 2) AS likely_column
FROM compared GROUP BY ALL HAVING NOT bool_or(feeds)
