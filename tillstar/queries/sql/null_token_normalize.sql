SELECT row_id, order_no, customer_name, store, order_date, status FROM order_cells
