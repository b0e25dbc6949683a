SELECT store_id, count(*) AS line_count, count(*) FILTER (unit_price < list_price) AS marked_down_lines,
    sum(quantity::DECIMAL(20, 0) * list_price)::DECIMAL(25, 2) AS list_revenue,
    sum(quantity::DECIMAL(20, 0) * (list_price - least(unit_price, list_price)))::DECIMAL(25, 2) AS markdown,
    (100 * markdown)::DOUBLE / list_revenue AS markdown_percent
FROM priced_sales JOIN list_prices USING (product_id, sale_month) JOIN gold_dim_store USING (store_id)
GROUP BY store_id
