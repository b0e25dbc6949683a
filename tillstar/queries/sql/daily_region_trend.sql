WITH sales AS (
    SELECT s.region, f.full_date, f.revenue FROM dated_facts f JOIN gold_dim_store s USING (store_id)
), daily AS (
    SELECT r.region AS store_region, d.full_date, coalesce(sum(s.revenue), 0)::DECIMAL(25, 2) AS revenue
    FROM (SELECT DISTINCT region FROM gold_dim_store) r
    JOIN gold_dim_date d ON true
    LEFT JOIN sales s ON s.full_date = d.full_date AND s.region IS NOT DISTINCT FROM r.region
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (
        PARTITION BY store_region ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING
    )::DECIMAL(25, 2) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY store_region, year(full_date) ORDER BY full_date)::DECIMAL(25, 2) AS revenue_ytd
FROM daily
