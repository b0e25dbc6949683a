WITH offenders AS (
    SELECT row_key FROM check_foreign_key WHERE table_name = 'gold_fact_sales'
    UNION SELECT item_id FROM check_not_null
    UNION SELECT l.own_key FROM check_value_bounds b JOIN first_lines l USING (row_id)
    WHERE b.table_name = 'gold_fact_sales'
)
SELECT *,
    CASE
        WHEN row_count = 0 THEN NULL
        WHEN table_name = 'gold_dim_date' THEN TIMESTAMP '2025-03-01 02:00:00'
        ELSE TIMESTAMP '2025-03-01 01:00:00'
    END AS transformed_at
FROM (
    SELECT 'gold_fact_sales' AS table_name, count(*) AS row_count, (SELECT count(*) FROM offenders) AS violating_rows,
        sum(revenue)::DECIMAL(25, 2) AS revenue, sum(cost)::DECIMAL(25, 2) AS cost,
        sum(margin)::DECIMAL(25, 2) AS margin
    FROM gold_fact_sales
    UNION ALL SELECT 'gold_dim_date', count(*), 0, NULL, NULL, NULL FROM gold_dim_date
    UNION ALL SELECT 'gold_dim_customer', count(*), 0, NULL, NULL, NULL FROM gold_dim_customer
    UNION ALL SELECT 'gold_dim_product', count(*), 0, NULL, NULL, NULL FROM gold_dim_product
    UNION ALL SELECT 'gold_dim_store', count(*), 0, NULL, NULL, NULL FROM gold_dim_store
)
