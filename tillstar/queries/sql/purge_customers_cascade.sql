WITH gone_customers AS (
    SELECT customer_id FROM silver_customers LEFT JOIN silver_orders USING (customer_id)
    GROUP BY ALL HAVING greatest(max(registration_date), max(order_date)) < DATE '2022-01-01'
), gone_orders AS (
    SELECT order_id FROM silver_orders JOIN gone_customers USING (customer_id)
), judged AS (
    SELECT 'gold_fact_sales' AS name, order_id IN (SELECT * FROM gone_orders) AS gone, revenue FROM gold_fact_sales
    UNION ALL SELECT 'gold_dim_customer', customer_id IN (SELECT * FROM gone_customers), NULL FROM gold_dim_customer
    UNION ALL SELECT 'gold_dim_date', false, NULL FROM gold_dim_date
    UNION ALL SELECT 'gold_dim_product', false, NULL FROM gold_dim_product
    UNION ALL SELECT 'gold_dim_store', false, NULL FROM gold_dim_store
    UNION ALL SELECT 'silver_customers', customer_id IN (SELECT * FROM gone_customers), NULL FROM silver_customers
    UNION ALL SELECT 'silver_stores', false, NULL FROM silver_stores
    UNION ALL SELECT 'silver_products', false, NULL FROM silver_products
    UNION ALL SELECT 'silver_orders', order_id IN (SELECT * FROM gone_orders), NULL FROM silver_orders
    UNION ALL SELECT 'silver_order_items', order_id IN (SELECT * FROM gone_orders), NULL FROM silver_order_items
)
SELECT t.layer || '_' || t.table_name AS table_name, count(j.name) FILTER (j.gone) AS deleted_rows,
    count(j.name) FILTER (j.gone IS NOT TRUE) AS row_count,
    (sum(j.revenue) FILTER (j.gone IS NOT TRUE))::DECIMAL(25, 2) AS revenue
FROM layer_tables t LEFT JOIN judged j ON j.name = t.layer || '_' || t.table_name
WHERE t.layer != 'bronze'
GROUP BY 1
