WITH visits AS (
    SELECT customer_id, list(DISTINCT order_date ORDER BY order_date) AS days
    FROM silver_orders WHERE order_date IS NOT NULL GROUP BY customer_id
), waits AS (
    SELECT customer_type, days[2] IS NOT NULL AS came,
        ((coalesce(days[2], (SELECT max(order_date) FROM silver_orders)) - days[1]) // 7)::INT AS week
    FROM visits JOIN silver_customers USING (customer_id)
), weeks AS (
    SELECT w.customer_type, w.week, count(*) AS waiting, count(*) FILTER (c.came AND c.week = w.week) AS returned
    FROM (SELECT DISTINCT customer_type, week FROM waits) w
    JOIN waits c ON [c.customer_type] = [w.customer_type] AND c.week >= w.week
    GROUP BY ALL
)
SELECT *, product(1 - returned / waiting) OVER (PARTITION BY customer_type ORDER BY week) AS share_still_away
FROM weeks
