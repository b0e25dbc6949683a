SELECT s.store_id, s.title, s.region, coalesce(lower(@strip(r.region)), 'none') = 'none' AS region_missing
FROM silver_stores s JOIN first_stores r ON r.own_key = s.store_id
