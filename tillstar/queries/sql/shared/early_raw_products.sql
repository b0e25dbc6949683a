SELECT * FROM raw_products WHERE epoch(received_at) < epoch(DATE '2024-01-01')
