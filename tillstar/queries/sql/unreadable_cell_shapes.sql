WITH rejected AS (
    SELECT 'raw_customers' AS table_name, 'registration_date' AS column_name, registration_date AS cell
    FROM customer_cells WHERE @date(registration_date) IS NULL
    UNION ALL SELECT 'raw_products', 'cost', cost FROM product_cells WHERE @money_number(cost) IS NULL
    UNION ALL SELECT 'raw_orders', 'order_date', order_date FROM order_cells WHERE @date(order_date) IS NULL
    UNION ALL SELECT 'raw_order_items', 'qty', qty FROM line_cells WHERE @number(qty) IS NULL
    UNION ALL SELECT 'raw_order_items', 'price', price FROM line_cells WHERE @money_number(price) IS NULL
)
SELECT table_name, column_name,
    regexp_replace(regexp_replace(@strip(cell), '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS cell_count, min(cell) AS example
FROM rejected WHERE cell IS NOT NULL GROUP BY ALL
