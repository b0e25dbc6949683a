WITH own AS (SELECT product_id, count(*) AS baskets FROM basket_products GROUP BY ALL)
SELECT a.product_id AS one, b.product_id AS other, count(*) AS shared, x.baskets AS one_baskets,
    y.baskets AS other_baskets
FROM basket_products a
JOIN basket_products b ON a.order_id = b.order_id AND a.product_id <> b.product_id
JOIN own x ON x.product_id = a.product_id
JOIN own y ON y.product_id = b.product_id
GROUP BY ALL
