SELECT f.*, d.full_date, d.year::INT AS year, d.quarter::INT AS quarter, d.month::INT AS month
FROM gold_fact_sales f JOIN gold_dim_date d USING (date_key)
