SELECT l.row_id, k.order_id, CASE WHEN o.arrival IS NULL THEN 'never' ELSE 'late' END AS alert,
    make_timestamp(o.arrival) AS order_received_at
FROM line_cells l
JOIN surrogate_uuid_keys k USING (row_id)
LEFT JOIN (SELECT own_key, min(epoch_us(received_at)) AS arrival FROM order_cells GROUP BY own_key) o
    ON o.own_key = k.order_id
WHERE k.order_id IS NOT NULL AND (o.arrival IS NULL OR o.arrival > epoch_us(l.received_at) + 86400000000)
