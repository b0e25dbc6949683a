SELECT store_id, title, city,
    CASE WHEN region <> 'None' THEN region ELSE @last_word(title) END AS region
FROM (SELECT own_key AS store_id, @title(title) AS title, city, @title(region) AS region FROM first_stores)
