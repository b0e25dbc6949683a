SELECT item_id, order_id, date_key, customer_id, store_id FROM gold_fact_sales
