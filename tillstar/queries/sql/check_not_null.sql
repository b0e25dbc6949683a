SELECT f.item_id, 'order_id' AS column_name, l.row_id
FROM silver_order_items f JOIN first_lines l ON l.own_key = f.item_id WHERE f.order_id IS NULL
UNION ALL
SELECT f.item_id, 'quantity', l.row_id
FROM silver_order_items f JOIN first_lines l ON l.own_key = f.item_id WHERE f.quantity IS NULL
