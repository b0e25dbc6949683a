SELECT o.order_id, o.match_key, count(c.customer_id) AS match_count,
    CASE WHEN count(c.customer_id) = 1 THEN any_value(c.customer_id) END AS customer_id
FROM (SELECT own_key AS order_id, @match_key(customer_name) AS match_key FROM first_orders) o
LEFT JOIN (SELECT customer_id, @match_key(name) AS match_key FROM silver_customers) c USING (match_key)
GROUP BY o.order_id, o.match_key
