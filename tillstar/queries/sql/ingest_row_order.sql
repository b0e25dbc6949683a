SELECT 'raw_' || table_name AS table_name, row_id,
    row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS load_position
FROM feed_rows
