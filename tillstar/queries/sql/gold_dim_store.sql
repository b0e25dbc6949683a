SELECT store_id, title, city, region FROM silver_stores
