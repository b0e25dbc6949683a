SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_products' AS table_name, 'title' AS column_name, title AS raw_value, @strip(title) AS cleaned
    FROM product_cells
    UNION ALL SELECT 'raw_products', 'category', category, @title(category) FROM product_cells
    UNION ALL SELECT 'raw_orders', 'status', status, lower(@strip(status)) FROM order_cells
    UNION ALL SELECT 'raw_stores', 'title', title, @title(title) FROM store_cells
    UNION ALL SELECT 'raw_stores', 'region', region, @title(region) FROM store_cells
    UNION ALL SELECT 'raw_customers', 'customer_type', customer_type, @title(customer_type) FROM customer_cells
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
