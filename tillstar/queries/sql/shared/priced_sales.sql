SELECT *, make_date(year, month, 1) AS sale_month
FROM dated_facts WHERE product_id IS NOT NULL AND unit_price > 0 AND quantity > 0
