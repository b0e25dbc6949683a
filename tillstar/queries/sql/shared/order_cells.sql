SELECT *, @key(order_no) AS own_key
FROM (
    SELECT row_id, received_at, @present(order_no) AS order_no, @present(customer_name) AS customer_name,
        @present(store) AS store, @present(order_date) AS order_date, @present(status) AS status
    FROM raw_orders
)
