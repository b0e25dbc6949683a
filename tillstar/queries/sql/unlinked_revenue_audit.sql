SELECT o.order_id IS NOT NULL AS has_order, f.date_key IS NOT NULL AS has_date,
    f.customer_id IS NOT NULL AS has_customer, s.store_id IS NOT NULL AS has_store,
    f.product_id IS NOT NULL AS has_product, count(*) AS line_count,
    count(*) FILTER (f.revenue IS NULL) AS unpriced_lines, sum(f.revenue)::DECIMAL(25, 2) AS revenue
FROM gold_fact_sales f
LEFT JOIN silver_orders o ON o.order_id = f.order_id
LEFT JOIN gold_dim_store s ON s.store_id = f.store_id
GROUP BY ALL
