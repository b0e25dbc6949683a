SELECT *, @key(product) AS own_key
FROM (
    SELECT row_id, @present(product) AS product, @present(title) AS title, @present(category) AS category,
        @present(cost) AS cost
    FROM raw_products
)
