WITH RECURSIVE links AS (
    SELECT one, other FROM basket_links WHERE shared >= 2 AND 10 * shared >= one_baskets + other_baskets - shared
), reached AS (
    SELECT product_id, product_id AS member FROM basket_products
    UNION SELECT l.other, r.member FROM reached r JOIN links l ON l.one = r.product_id WHERE r.member < l.other
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE one = product_id) AS link_count
FROM (SELECT product_id, min(member) AS group_id FROM reached GROUP BY product_id)
