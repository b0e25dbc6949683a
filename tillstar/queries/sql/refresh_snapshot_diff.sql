SELECT coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
    coalesce(a.store_region, b.store_region) AS store_region,
    coalesce(b.lines, 0) AS lines_before, coalesce(a.lines, 0) AS lines_after,
    coalesce(b.revenue, 0)::DECIMAL(25, 2) AS revenue_before, coalesce(a.revenue, 0)::DECIMAL(25, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(25, 2) AS revenue_change
FROM closed_months a
FULL JOIN early_closed_months b
    ON a.year = b.year AND a.month = b.month AND a.store_region IS NOT DISTINCT FROM b.store_region
WHERE lines_before <> lines_after OR revenue_change <> 0
