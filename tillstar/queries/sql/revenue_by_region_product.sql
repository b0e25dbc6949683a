SELECT s.region AS store_region, p.title AS product_name, sum(f.revenue)::DECIMAL(25, 2) AS total_revenue
FROM gold_fact_sales f JOIN gold_dim_store s USING (store_id) JOIN gold_dim_product p USING (product_id)
GROUP BY ALL
