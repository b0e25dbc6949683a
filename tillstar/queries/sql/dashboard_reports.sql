SELECT 'top_products' AS report,
    row_number() OVER (
        ORDER BY store_region NULLS LAST, total_revenue DESC NULLS FIRST, product_name NULLS LAST
    )::INT AS position,
    store_region AS label, product_name AS detail, total_revenue AS amount
FROM report_top_products_by_region
UNION ALL
SELECT 'customer_segments', position::INT, name, value_segment, total_spending::DOUBLE FROM top_spenders
UNION ALL
SELECT 'product_pairs',
    row_number() OVER (ORDER BY times_purchased_together DESC, primary_product, secondary_product)::INT,
    primary_product, secondary_product, times_purchased_together
FROM report_product_pairs
UNION ALL
SELECT 'retention_rate', 1, retention_rate, NULL, NULL FROM report_retention_rate
