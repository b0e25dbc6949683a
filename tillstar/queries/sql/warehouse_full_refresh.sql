WITH staged AS (
    SELECT *, cells[1] AS c1, cells[2] AS c2, cells[3] AS c3, cells[4] AS c4, cells[5] AS c5 FROM bronze_load_directory
), kept AS (
    SELECT * FROM (SELECT *, @key(c1) AS own_key FROM staged WHERE c1 IS NOT NULL)
    QUALIFY id = min(id) OVER (PARTITION BY folder, table_name, own_key)
), shared_names AS (
    SELECT folder, table_name, @match_key(c2) AS match_key FROM kept GROUP BY ALL HAVING count(*) > 1
), heads AS (
    SELECT folder, @match_key(c2) AS match_key, @key(c3) AS parent_key, @date(c4) AS order_date
    FROM kept WHERE table_name = 'orders'
), catalogue AS (
    SELECT folder, @match_key(c2) AS match_key, @money(c4) AS unit_cost, @money_number(c4) AS written
    FROM kept WHERE table_name = 'products'
), sales AS (
    SELECT folder, @match_key(c3) AS match_key, @key(c2) AS parent_key, @quantity(c4)::DECIMAL(20, 0) AS quantity,
        @money(c5) AS unit_price, @money_number(c5) AS written
    FROM kept WHERE table_name = 'order_items'
), shops AS (
    SELECT folder, @title(c2) AS title, @title(c4) AS region FROM kept WHERE table_name = 'stores'
), children AS (
    SELECT folder, match_key, 'customers' AS named, parent_key, 'stores' AS keyed FROM heads
    UNION ALL SELECT folder, match_key, 'products', parent_key, 'orders' FROM sales
), failures AS (
    SELECT folder, 4 AS step FROM export_files
    UNION SELECT folder, 1 FROM staged JOIN declared_columns USING (table_name) WHERE length(cells[place]) > width
    UNION SELECT folder, 2 FROM catalogue WHERE written IS NOT NULL AND unit_cost IS NULL
    UNION SELECT folder, 2 FROM sales WHERE written IS NOT NULL AND unit_price IS NULL OR quantity IS NULL
    UNION SELECT c.folder, 2 FROM children c
    JOIN shared_names s ON s.folder = c.folder AND s.table_name = c.named AND s.match_key = c.match_key
    UNION SELECT c.folder, 2 FROM children c
    ANTI JOIN kept k ON k.folder = c.folder AND k.table_name = c.keyed AND k.own_key = c.parent_key
    WHERE c.parent_key IS NOT NULL
    UNION SELECT folder, 3 FROM sales LEFT JOIN catalogue USING (folder, match_key)
    WHERE parent_key IS NULL
        OR abs(quantity) * greatest(abs(unit_price), abs(unit_cost), abs(unit_price - unit_cost)) >= 10000000000000
    UNION SELECT folder, 3 FROM kept
    WHERE table_name = 'customers' AND length(@title(c5)) > 30 OR table_name = 'products' AND length(@title(c3)) > 50
    UNION SELECT folder, 3 FROM shops
    WHERE length(title) > 100 OR length(IF(region IS NULL OR region = 'None', @last_word(title), region)) > 50
), sizes AS (
    SELECT folder, 1 AS step, table_name, count(*) AS row_count FROM staged GROUP BY ALL
    UNION ALL SELECT folder, 2, table_name, count(*) FROM kept GROUP BY ALL
    UNION ALL SELECT folder, 3, 'dim_' || table_name[:-2], count(*) FROM kept GROUP BY ALL
    UNION ALL SELECT folder, 3, 'dim_date', max(order_date) - min(order_date) + 1 FROM heads GROUP BY ALL
    UNION ALL SELECT folder, 3, 'fact_sales', count(*) FROM sales GROUP BY ALL
)
SELECT f.folder, t.layer, t.table_name,
    CASE WHEN t.step < f.step THEN 'published' WHEN t.step = f.step THEN 'failed' ELSE 'skipped' END AS outcome,
    CASE WHEN t.step < f.step THEN coalesce(s.row_count, 0) END AS row_count,
    CASE WHEN t.step < f.step AND t.table_name = 'fact_sales' THEN r.revenue::DECIMAL(25, 2) END AS revenue
FROM (SELECT folder, min(step) AS step FROM failures GROUP BY folder) f
JOIN layer_tables t ON true
LEFT JOIN sizes s ON s.folder = f.folder AND s.step = t.step AND s.table_name = t.table_name
LEFT JOIN (SELECT folder, sum(quantity * unit_price) AS revenue FROM sales GROUP BY folder) r ON r.folder = f.folder
