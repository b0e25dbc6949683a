SELECT *, @segment(tier) AS value_segment
FROM (
    SELECT *, ntile(3) OVER (ORDER BY total_spending DESC NULLS FIRST, customer_id NULLS LAST)::INT AS tier
    FROM spend_by_customer
)
