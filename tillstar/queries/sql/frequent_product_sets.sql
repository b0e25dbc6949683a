WITH RECURSIVE needed AS (
    SELECT greatest(4, ceil(count(DISTINCT order_id) / 2000)) AS baskets FROM basket_products
), held AS (
    SELECT order_id, [product_id] AS ids FROM basket_products
    UNION ALL
    SELECT * FROM (
        SELECT h.order_id, list_append(h.ids, b.product_id) AS ids
        FROM held h JOIN basket_products b ON b.order_id = h.order_id AND b.product_id > h.ids[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY ids) >= (SELECT baskets FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count
FROM held WHERE len(ids) > 1 GROUP BY ids
