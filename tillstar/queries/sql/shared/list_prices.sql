SELECT product_id, sale_month, unit_price AS list_price
FROM priced_sales GROUP BY product_id, sale_month, unit_price HAVING count(*) >= 3
QUALIFY row_number() OVER (PARTITION BY product_id, sale_month ORDER BY count(*) DESC, unit_price DESC) = 1
