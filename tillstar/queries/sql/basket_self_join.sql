SELECT primary_id, secondary_id, count(DISTINCT order_id) AS order_count, count(*) AS line_pairs
FROM line_pairs GROUP BY ALL
