SELECT layer, table_name,
    CASE
        WHEN row_count = 0 THEN NULL
        WHEN layer = 'bronze' THEN TIMESTAMP '2025-03-01 00:00:00'
        WHEN table_name = 'dim_date' THEN TIMESTAMP '2025-03-01 02:00:00'
        ELSE TIMESTAMP '2025-03-01 01:00:00'
    END AS stamped_at
FROM load_row_counts
