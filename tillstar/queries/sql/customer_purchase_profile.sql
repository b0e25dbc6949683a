WITH totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(revenue)::DECIMAL(25, 2) AS total_spending,
        min(full_date) AS first_date, max(full_date) AS last_date
    FROM dated_facts GROUP BY customer_id
), gaps AS (
    SELECT customer_id, full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS gap
    FROM (SELECT DISTINCT customer_id, full_date FROM dated_facts)
), favourites AS (
    SELECT customer_id, category AS favourite_category
    FROM dated_facts JOIN gold_dim_product USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, coalesce(orders, 0) AS order_count, total_spending, first_date, last_date,
    ((SELECT max(full_date) FROM dated_facts) - last_date)::INT AS recency_days, longest_gap_days, favourite_category
FROM gold_dim_customer
LEFT JOIN totals USING (customer_id)
LEFT JOIN (SELECT customer_id, max(gap)::INT AS longest_gap_days FROM gaps GROUP BY customer_id) USING (customer_id)
LEFT JOIN favourites USING (customer_id)
