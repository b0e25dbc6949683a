WITH latest AS (
    SELECT own_key AS order_id, lower(@strip(status)) AS latest_status FROM order_cells WHERE latest_status <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY own_key)
)
SELECT o.status AS kept_status, latest_status, count(DISTINCT order_id) AS order_count,
    sum(f.revenue)::DECIMAL(25, 2) AS revenue
FROM silver_orders o JOIN latest USING (order_id) LEFT JOIN gold_fact_sales f USING (order_id)
WHERE o.status IS NULL OR o.status <> latest_status
GROUP BY ALL
