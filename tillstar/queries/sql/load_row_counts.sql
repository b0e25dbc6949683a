WITH too_wide AS (
    SELECT 'gold_dim_customer' AS table_name, count(*) AS violating_rows FROM gold_dim_customer
    WHERE length(name) > 100 OR length(city) > 80 OR length(customer_type) > 30
    UNION ALL SELECT 'gold_dim_product', count(*) FROM gold_dim_product
    WHERE length(title) > 100 OR length(category) > 50
    UNION ALL SELECT 'gold_dim_store', count(*) FROM gold_dim_store
    WHERE length(title) > 100 OR length(city) > 80 OR length(region) > 50
)
SELECT 'bronze' AS layer, s.table_name[8:] AS table_name, s.raw_rows AS row_count,
    count(DISTINCT b.row_id) AS violating_rows
FROM silver_layer_rebuild s
LEFT JOIN check_value_bounds b ON b.table_name = 'raw_' || s.table_name[8:] AND b.problem = 'too_long'
GROUP BY ALL
UNION ALL SELECT 'silver', table_name[8:], row_count, violating_rows FROM silver_layer_rebuild
UNION ALL SELECT 'gold', g.table_name[6:], g.row_count, coalesce(w.violating_rows, g.violating_rows)
FROM gold_layer_rebuild g LEFT JOIN too_wide w USING (table_name)
