SELECT f.file_id, f.folder, d.table_name, count(b.id) AS row_count,
    coalesce(sum(len(b.cells) - list_count(b.cells)), 0)::BIGINT AS null_cells
FROM export_files f
LEFT JOIN (SELECT DISTINCT table_name FROM declared_columns) d ON f.file_name = d.table_name || '.csv'
LEFT JOIN bronze_load_directory b ON b.folder = f.folder AND b.table_name = d.table_name
GROUP BY ALL
