SELECT f.year, f.month, s.region AS store_region, count(*) AS lines, sum(f.revenue) AS revenue
FROM dated_facts f JOIN gold_dim_store s USING (store_id)
WHERE f.year < 2024
GROUP BY ALL
