SELECT * FROM raw_order_items WHERE epoch(received_at) < epoch(DATE '2024-01-01')
