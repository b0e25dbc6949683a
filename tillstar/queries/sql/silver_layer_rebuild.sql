WITH offenders AS (
    SELECT table_name[8:] AS table_name, row_key FROM check_primary_key
    UNION SELECT table_name[8:], row_key FROM check_foreign_key WHERE table_name LIKE 'silver%'
    UNION SELECT r.table_name, r.own_key
    FROM check_value_bounds b JOIN feed_rows r ON b.table_name = 'raw_' || r.table_name AND b.row_id = r.row_id
    WHERE b.problem = 'overflow'
)
SELECT 'silver_' || t.table_name AS table_name, count(r.row_id) AS raw_rows,
    count(r.row_id) - count(r.own_key) AS keyless_rows, count(r.own_key) - count(DISTINCT r.own_key) AS repeated_rows,
    count(DISTINCT r.own_key) AS row_count, count(DISTINCT o.row_key) AS violating_rows
FROM layer_tables t
LEFT JOIN feed_rows r USING (table_name)
LEFT JOIN offenders o ON o.table_name = t.table_name AND o.row_key = r.own_key
WHERE t.layer = 'silver'
GROUP BY t.table_name
