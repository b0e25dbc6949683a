SELECT *, @key(customer_id) AS own_key
FROM (
    SELECT row_id, received_at, @present(customer_id) AS customer_id, @present(name) AS name, @present(city) AS city,
        @present(registration_date) AS registration_date, @present(customer_type) AS customer_type
    FROM raw_customers
)
