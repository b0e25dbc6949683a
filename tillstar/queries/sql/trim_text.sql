SELECT row_id, @strip(product) AS title FROM line_cells
