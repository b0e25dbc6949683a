SELECT r.order_id, r.customer_id, o.customer_name, @key(o.store) AS store_id, @date(o.order_date) AS order_date,
    lower(@strip(o.status)) AS status
FROM first_orders o JOIN resolve_customer_by_name r ON r.order_id = o.own_key
