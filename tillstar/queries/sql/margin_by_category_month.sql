SELECT f.year, f.month, p.category, count(*) AS line_count, sum(f.quantity)::BIGINT AS units,
    sum(f.revenue)::DECIMAL(25, 2) AS revenue, sum(f.cost)::DECIMAL(25, 2) AS cost,
    sum(f.margin)::DECIMAL(25, 2) AS margin,
    (100 * sum(f.margin))::DOUBLE / nullif(sum(f.revenue), 0)::DOUBLE AS margin_percent
FROM dated_facts f JOIN gold_dim_product p USING (product_id)
WHERE f.margin IS NOT NULL
GROUP BY f.year, f.month, p.category
