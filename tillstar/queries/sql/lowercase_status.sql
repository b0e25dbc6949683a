SELECT row_id, lower(@strip(status)) AS status FROM order_cells
