SELECT *, @date_key(order_date) AS date_key FROM (SELECT row_id, @date(order_date) AS order_date FROM order_cells)
