SELECT l.item_id, l.product_id, p.cost AS unit_cost
FROM silver_order_items l LEFT JOIN silver_products p USING (product_id)
