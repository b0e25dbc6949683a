SELECT n.*,
    CASE
        WHEN o.item_id IS NULL THEN 'inserted' WHEN n IS NOT DISTINCT FROM o THEN 'unchanged' ELSE 'updated'
    END AS merge_action
FROM gold_fact_sales n LEFT JOIN early_gold_fact_sales o ON o.item_id = n.item_id
