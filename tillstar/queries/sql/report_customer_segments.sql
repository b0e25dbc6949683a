SELECT name AS customer_full_name, total_spending::DOUBLE AS total_spending, value_segment FROM top_spenders
