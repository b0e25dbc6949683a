SELECT *, dense_rank() OVER (PARTITION BY store_region ORDER BY total_revenue DESC NULLS FIRST)::INT AS sales_rank
FROM revenue_by_region_product
