SELECT row_id, @match_key(customer_name) AS match_key FROM order_cells
