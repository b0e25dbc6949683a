SELECT n.*,
    CASE
        WHEN o.order_id IS NULL THEN 'inserted' WHEN n IS NOT DISTINCT FROM o THEN 'unchanged' ELSE 'updated'
    END AS merge_action
FROM silver_orders n LEFT JOIN early_silver_orders o ON o.order_id = n.order_id
