SELECT 'silver_orders' AS table_name, order_id AS row_key, match_count AS copies
FROM resolve_customer_by_name WHERE match_count > 1
UNION ALL
SELECT 'silver_order_items', l.item_id, r.match_count
FROM silver_order_items l JOIN resolve_product_by_title r ON r.match_key = @match_key(l.product_title)
WHERE r.match_count > 1
