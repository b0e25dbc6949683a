SELECT a.order_id, a.product_id AS primary_id, b.product_id AS secondary_id
FROM silver_order_items a JOIN silver_order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
