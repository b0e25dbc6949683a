SELECT table_name, unnest(names) AS column_name, unnest(widths) AS width, generate_subscripts(names, 1) AS place
FROM (VALUES
    ('customers', ['customer_id', 'name', 'city', 'registration_date', 'type'], [50, 100, 80, 30, 30]),
    ('stores', ['store', 'title', 'city', 'region'], [50, 100, 80, 50]),
    ('products', ['product', 'title', 'category', 'cost'], [50, 100, 50, 20]),
    ('orders', ['order', 'customer_name', 'store', 'date', 'status'], [50, 100, 50, 30, 30]),
    ('order_items', ['item', 'order', 'product', 'qty', 'price'], [50, 50, 100, 20, 20])
) AS declared (table_name, names, widths)
