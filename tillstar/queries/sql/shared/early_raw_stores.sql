SELECT * FROM raw_stores WHERE epoch(received_at) < epoch(DATE '2024-01-01')
