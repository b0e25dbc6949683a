SELECT row_id, @quantity(qty) AS quantity,
    CASE WHEN @number(qty) IS NULL THEN 'defaulted' WHEN quantity IS NULL THEN 'overflow' ELSE 'ok' END AS outcome
FROM line_cells
