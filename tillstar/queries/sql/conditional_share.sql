SELECT *, 100 * retained / nullif(buyers, 0) AS retained_percent
FROM (SELECT count(*) AS buyers, count(*) FILTER (retained) AS retained FROM active_quarters)
