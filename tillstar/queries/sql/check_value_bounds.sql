WITH measured AS (SELECT l.row_id, l.price, m.* FROM first_lines l JOIN line_measures m ON m.item_id = l.own_key)
SELECT 'raw_' || r.table_name AS table_name, r.row_id, r.names[d.place] AS column_name, 'too_long' AS problem
FROM feed_rows r JOIN declared_columns d USING (table_name)
WHERE length(r.cells[d.place]) > d.width
UNION ALL SELECT 'raw_products', row_id, 'cost', 'overflow'
FROM first_products WHERE @money_number(cost) IS NOT NULL AND @money(cost) IS NULL
UNION ALL SELECT 'raw_order_items', row_id, 'price', 'overflow'
FROM measured WHERE @money_number(price) IS NOT NULL AND unit_price IS NULL
UNION ALL SELECT 'raw_order_items', row_id, 'qty', 'overflow' FROM measured WHERE quantity IS NULL
UNION ALL SELECT 'gold_fact_sales', row_id, 'revenue', 'overflow'
FROM measured WHERE abs(quantity * unit_price::DECIMAL(24, 2)) >= 10000000000000
UNION ALL SELECT 'gold_fact_sales', row_id, 'cost', 'overflow'
FROM measured WHERE abs(quantity * unit_cost::DECIMAL(24, 2)) >= 10000000000000
UNION ALL SELECT 'gold_fact_sales', row_id, 'margin', 'overflow'
FROM measured WHERE abs(revenue - cost) >= 10000000000000
