SELECT 'customers' AS table_name, row_id, own_key, [customer_id, name, city, registration_date, customer_type] AS cells,
    ['customer_id', 'name', 'city', 'registration_date', 'customer_type'] AS names
FROM customer_cells
UNION ALL
SELECT 'stores', row_id, own_key, [store, title, city, region], ['store', 'title', 'city', 'region']
FROM store_cells
UNION ALL
SELECT 'products', row_id, own_key, [product, title, category, cost], ['product', 'title', 'category', 'cost']
FROM product_cells
UNION ALL
SELECT 'orders', row_id, own_key, [order_no, customer_name, store, order_date, status],
    ['order_no', 'customer_name', 'store', 'order_date', 'status']
FROM order_cells
UNION ALL
SELECT 'order_items', row_id, own_key, [item, order_no, product, qty, price],
    ['item', 'order_no', 'product', 'qty', 'price']
FROM line_cells
