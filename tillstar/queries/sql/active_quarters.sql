SELECT customer_id, count(DISTINCT year * 10 + quarter) AS quarter_count, min(year * 10 + quarter) AS first_quarter,
    max(year * 10 + quarter) AS last_quarter, quarter_count > 1 AS retained
FROM dated_facts GROUP BY customer_id
