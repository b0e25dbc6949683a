SELECT store_id, product_id, revenue, row_number() OVER best_first::INT AS position,
    sum(revenue) OVER best_first::DOUBLE / sum(revenue) OVER whole_store::DOUBLE AS cumulative_share,
    CASE
        WHEN 100 * (sum(revenue) OVER best_first - revenue) < 80 * sum(revenue) OVER whole_store THEN 'A'
        WHEN 100 * (sum(revenue) OVER best_first - revenue) < 95 * sum(revenue) OVER whole_store THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT store_id, product_id, sum(revenue)::DECIMAL(25, 2) AS revenue
    FROM gold_fact_sales JOIN gold_dim_store USING (store_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL HAVING sum(revenue) > 0
)
WINDOW whole_store AS (PARTITION BY store_id), best_first AS (PARTITION BY store_id ORDER BY revenue DESC, product_id)
