SELECT *, @key(store) AS own_key
FROM (
    SELECT row_id, @present(store) AS store, @present(title) AS title, @present(city) AS city,
        @present(region) AS region
    FROM raw_stores
)
