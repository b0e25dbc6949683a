SELECT * FROM raw_customers WHERE epoch(received_at) < epoch(DATE '2024-01-01')
