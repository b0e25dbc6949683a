WITH starts AS (
    SELECT *, lag(list_price) OVER (PARTITION BY product_id ORDER BY sale_month) AS earlier
    FROM list_prices QUALIFY earlier IS NULL OR earlier <> list_price
), periods AS (
    SELECT *, lead(sale_month) OVER (PARTITION BY product_id ORDER BY sale_month) AS next_start FROM starts
)
SELECT p.product_id, p.sale_month AS first_month, max(m.sale_month) AS last_month, p.list_price,
    (100 * (p.list_price - p.earlier))::DOUBLE / p.earlier AS change_percent
FROM periods p
JOIN list_prices m ON m.product_id = p.product_id AND m.sale_month < coalesce(p.next_start, DATE 'infinity')
GROUP BY ALL
