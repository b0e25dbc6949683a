SELECT 'raw_' || table_name AS table_name, row_id, 'repeat' AS reason, first(row_id) OVER same_key AS kept_row_id,
    cells[2:] IS DISTINCT FROM first(cells[2:]) OVER same_key AS differs
FROM feed_rows
WHERE own_key IS NOT NULL
WINDOW same_key AS (PARTITION BY table_name, own_key ORDER BY row_id)
QUALIFY row_id > kept_row_id
UNION ALL
SELECT 'raw_' || table_name, row_id, 'no_key', NULL, NULL FROM feed_rows WHERE own_key IS NULL
