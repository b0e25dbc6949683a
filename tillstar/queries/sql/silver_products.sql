SELECT own_key AS product_id, @strip(title) AS title, @title(category) AS category, @money(cost) AS cost
FROM first_products
