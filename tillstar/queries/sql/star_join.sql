SELECT f.item_id, f.order_id, f.full_date, c.name AS customer_name, c.customer_type, s.region AS store_region,
    p.title AS product_name, p.category, f.quantity, f.revenue, f.margin
FROM dated_facts f
JOIN gold_dim_customer c USING (customer_id)
JOIN gold_dim_store s USING (store_id)
JOIN gold_dim_product p USING (product_id)
