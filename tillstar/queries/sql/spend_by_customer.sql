SELECT customer_id, sum(revenue)::DECIMAL(25, 2) AS total_spending FROM gold_fact_sales GROUP BY ALL
