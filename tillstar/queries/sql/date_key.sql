SELECT order_id, order_date, @date_key(order_date) AS date_key FROM silver_orders
