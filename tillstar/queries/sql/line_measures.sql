SELECT *, TRY_CAST(revenue - cost AS DECIMAL(15, 2)) AS margin
FROM (
    SELECT l.item_id, l.quantity, l.unit_price, p.cost AS unit_cost,
        TRY_CAST(l.quantity * l.unit_price::DECIMAL(24, 2) AS DECIMAL(15, 2)) AS revenue,
        TRY_CAST(l.quantity * p.cost::DECIMAL(24, 2) AS DECIMAL(15, 2)) AS cost
    FROM silver_order_items l LEFT JOIN silver_products p USING (product_id)
)
