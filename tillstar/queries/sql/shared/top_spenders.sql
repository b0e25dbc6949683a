SELECT row_number() OVER (ORDER BY total_spending DESC NULLS FIRST, customer_id) AS position, *
FROM ntile_value_segments JOIN gold_dim_customer USING (customer_id)
QUALIFY position <= 15
