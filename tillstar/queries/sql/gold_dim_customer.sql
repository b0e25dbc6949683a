SELECT customer_id, name, city, customer_type, registration_date FROM silver_customers
