SELECT own_key AS customer_id, name, city, @date(registration_date) AS registration_date,
    @title(customer_type) AS customer_type
FROM first_customers
