SELECT row_id, @title(customer_type) AS customer_type FROM customer_cells
