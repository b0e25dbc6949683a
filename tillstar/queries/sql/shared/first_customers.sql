SELECT * FROM customer_cells WHERE own_key IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY own_key)
