WITH leftmost AS (
    SELECT file_id, header, column_name, min(position) AS position FROM header_snake_case GROUP BY ALL
), winners AS (
    SELECT * FROM leftmost QUALIFY position = max(position) OVER (PARTITION BY file_id, column_name)
)
SELECT o.folder, d.table_name, d.column_name,
    CASE WHEN f.file_id IS NULL THEN 'no_file' WHEN w.position IS NULL THEN 'absent' ELSE 'found' END AS status,
    w.position, w.header
FROM (SELECT DISTINCT folder FROM export_files) o
JOIN declared_columns d ON true
LEFT JOIN export_files f ON f.folder = o.folder AND f.file_name = d.table_name || '.csv'
LEFT JOIN winners w ON w.file_id = f.file_id AND w.column_name = d.column_name
