WITH monthly AS (
    SELECT store_id, year, month, sum(revenue) AS revenue FROM dated_facts WHERE revenue IS NOT NULL GROUP BY ALL
)
SELECT s.region AS store_region, m.year, m.month, count(*) AS store_count,
    sum(b.revenue)::DECIMAL(25, 2) AS revenue_before, sum(m.revenue)::DECIMAL(25, 2) AS revenue,
    (100 * sum(m.revenue - b.revenue))::DOUBLE / nullif(abs(sum(b.revenue)), 0) AS growth_percent
FROM monthly m
JOIN monthly b ON b.store_id = m.store_id AND b.month = m.month AND b.year = m.year - 1
JOIN gold_dim_store s ON s.store_id = m.store_id
GROUP BY ALL
