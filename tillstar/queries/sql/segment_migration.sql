WITH tiers AS (
    SELECT year, customer_id, ntile(3) OVER (PARTITION BY year ORDER BY sum(revenue) DESC, customer_id) AS tier
    FROM dated_facts WHERE customer_id IS NOT NULL AND revenue IS NOT NULL
    GROUP BY year, customer_id
)
SELECT y.from_year, coalesce(@segment(a.tier), 'Inactive') AS from_segment,
    coalesce(@segment(b.tier), 'Inactive') AS to_segment, count(*) AS customer_count
FROM (SELECT unnest(range(min(year), max(year)))::INT AS from_year FROM tiers) y
JOIN (SELECT DISTINCT customer_id FROM tiers) c ON true
LEFT JOIN tiers a ON a.customer_id = c.customer_id AND a.year = y.from_year
LEFT JOIN tiers b ON b.customer_id = c.customer_id AND b.year = y.from_year + 1
WHERE a.tier IS NOT NULL OR b.tier IS NOT NULL
GROUP BY ALL
