SELECT step, layer, unnest(names) AS table_name
FROM (VALUES
    (1, 'bronze', ['customers', 'stores', 'products', 'orders', 'order_items']),
    (2, 'silver', ['customers', 'stores', 'products', 'orders', 'order_items']),
    (3, 'gold', ['dim_date', 'dim_customer', 'dim_product', 'dim_store', 'fact_sales'])
) AS layers (step, layer, names)
