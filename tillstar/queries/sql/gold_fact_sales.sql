SELECT l.item_id, l.order_id, @date_key(o.order_date) AS date_key, o.customer_id, o.store_id, l.product_id,
    l.quantity, l.unit_price::DECIMAL(12, 2) AS unit_price, m.revenue, m.cost, m.margin
FROM silver_order_items l JOIN line_measures m USING (item_id) LEFT JOIN silver_orders o USING (order_id)
