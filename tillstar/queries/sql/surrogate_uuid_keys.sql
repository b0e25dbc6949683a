SELECT row_id, own_key AS item_id, @key(order_no) AS order_id FROM line_cells
