SELECT * FROM (
    SELECT 'silver_orders' AS table_name, 'customer_id' AS column_name, order_id AS row_key, customer_id AS missing_key
    FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL SELECT 'silver_orders', 'store_id', order_id, store_id
    FROM silver_orders ANTI JOIN silver_stores USING (store_id)
    UNION ALL SELECT 'silver_order_items', 'order_id', item_id, order_id
    FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'silver_order_items', 'product_id', item_id, product_id
    FROM silver_order_items ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'gold_fact_sales', 'date_key', item_id, date_key::VARCHAR
    FROM gold_fact_sales ANTI JOIN gold_dim_date USING (date_key)
    UNION ALL SELECT 'gold_fact_sales', 'customer_id', item_id, customer_id
    FROM gold_fact_sales ANTI JOIN gold_dim_customer USING (customer_id)
    UNION ALL SELECT 'gold_fact_sales', 'store_id', item_id, store_id
    FROM gold_fact_sales ANTI JOIN gold_dim_store USING (store_id)
    UNION ALL SELECT 'gold_fact_sales', 'product_id', item_id, product_id
    FROM gold_fact_sales ANTI JOIN gold_dim_product USING (product_id)
)
WHERE missing_key IS NOT NULL
