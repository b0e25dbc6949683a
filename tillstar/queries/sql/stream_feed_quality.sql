SELECT make_timestamp(epoch_us(l.received_at))::DATE AS received_date, count(*) AS row_count,
    count(*) FILTER (l.item IS NULL) AS keyless_rows, count(*) FILTER (l.order_no IS NULL) AS orderless_rows,
    count(*) FILTER (q.outcome <> 'ok') AS bad_quantities, count(*) FILTER (m.outcome <> 'ok') AS bad_prices,
    count(*) FILTER (p.match_key IS NULL) AS unmatched_titles
FROM line_cells l
JOIN coerce_quantity q USING (row_id)
JOIN parse_money m USING (row_id)
LEFT JOIN (SELECT DISTINCT @match_key(title) AS match_key FROM silver_products) p
    ON p.match_key = @match_key(l.product)
GROUP BY ALL
