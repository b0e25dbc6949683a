SELECT * FROM raw_orders WHERE epoch(received_at) < epoch(DATE '2024-01-01')
