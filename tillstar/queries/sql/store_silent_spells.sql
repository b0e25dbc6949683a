WITH placed AS (
    SELECT store_id, order_date FROM silver_orders JOIN silver_stores USING (store_id) WHERE order_date IS NOT NULL
), chain_days AS (
    SELECT order_date, count(*) AS orders FROM placed GROUP BY ALL
), shares AS (
    SELECT store_id, own / (SELECT sum(orders) FROM chain_days WHERE order_date BETWEEN opened AND latest) AS share
    FROM (
        SELECT store_id, count(*) AS own, min(order_date) AS opened, max(order_date) AS latest FROM placed GROUP BY ALL
    )
), spells AS (
    SELECT store_id, order_date + 1 AS first_day, lead(order_date) OVER in_time IS NULL AS ongoing,
        coalesce(lead(order_date) OVER in_time - 1, (SELECT max(order_date) FROM placed)) AS last_day
    FROM (SELECT DISTINCT * FROM placed)
    WINDOW in_time AS (PARTITION BY store_id ORDER BY order_date)
)
SELECT store_id, first_day, last_day, ongoing, sum(orders) * any_value(share) AS expected_orders
FROM spells JOIN shares USING (store_id) JOIN chain_days ON order_date BETWEEN first_day AND last_day
GROUP BY ALL HAVING expected_orders >= 5
