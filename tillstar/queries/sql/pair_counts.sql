SELECT a.title AS primary_product, b.title AS secondary_product, count(*) AS times_purchased_together
FROM line_pairs
JOIN gold_dim_product a ON a.product_id = primary_id
JOIN gold_dim_product b ON b.product_id = secondary_id
GROUP BY ALL
