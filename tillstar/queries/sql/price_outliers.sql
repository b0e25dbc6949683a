WITH priced AS (
    SELECT * FROM silver_order_items WHERE product_id IS NOT NULL AND unit_price > 0
), usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT item_id, product_id, unit_price, usual_price,
    CASE WHEN unit_price >= 10 * usual_price THEN 'high' WHEN 10 * unit_price <= usual_price THEN 'low' END AS direction
FROM priced JOIN usual USING (product_id)
WHERE direction IS NOT NULL
