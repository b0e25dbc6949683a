SELECT row_id, own_key AS order_id FROM order_cells WHERE own_key IS NOT NULL
