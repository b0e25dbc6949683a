SELECT
    CASE grouping(region, store_id, year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'store' WHEN 3 THEN 'region' ELSE 'total'
    END AS level,
    region AS store_region, store_id, year, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS buyers, sum(revenue)::DECIMAL(25, 2) AS revenue
FROM dated_facts JOIN gold_dim_store USING (store_id)
GROUP BY ROLLUP (region, store_id, year)
HAVING count(*) > 0
