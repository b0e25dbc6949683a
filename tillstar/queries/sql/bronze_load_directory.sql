WITH layouts AS (
    SELECT s.folder, s.table_name, list(s.position ORDER BY d.place) AS positions
    FROM schema_conform s JOIN declared_columns d USING (table_name, column_name)
    GROUP BY ALL HAVING count(s.position) > 0
)
SELECT l.folder, l.table_name, r.record_no AS id,
    [@present(cell) FOR cell IN [r.cells[place] FOR place IN l.positions]] AS cells
FROM layouts l
JOIN export_files f ON f.folder = l.folder AND f.file_name = l.table_name || '.csv'
JOIN csv_ingest_strings r USING (file_id)
