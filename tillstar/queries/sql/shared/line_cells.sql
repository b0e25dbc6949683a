SELECT *, @key(item) AS own_key
FROM (
    SELECT row_id, received_at, @present(item) AS item, @present(order_no) AS order_no,
        @present(product) AS product, @present(qty) AS qty, @present(price) AS price
    FROM raw_order_items
)
