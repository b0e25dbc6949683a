SELECT product_id, title, category, cost::DECIMAL(12, 2) AS cost FROM silver_products
