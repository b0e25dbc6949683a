SELECT l.match_key, l.line_count, l.spellings, count(p.product_id) AS match_count,
    CASE WHEN count(p.product_id) = 1 THEN any_value(p.product_id) END AS product_id
FROM (
    SELECT @match_key(product) AS match_key, count(*) AS line_count, count(DISTINCT product) AS spellings
    FROM first_lines GROUP BY ALL
) l
LEFT JOIN (SELECT product_id, @match_key(title) AS match_key FROM silver_products) p USING (match_key)
GROUP BY l.match_key, l.line_count, l.spellings
