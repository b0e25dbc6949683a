SELECT row_id, item, order_no, product, qty, price FROM line_cells
