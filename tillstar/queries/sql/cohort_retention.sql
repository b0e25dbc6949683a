WITH active AS (
    SELECT customer_id, full_date, date_trunc('quarter', min(full_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM dated_facts WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY cohort
)
SELECT *, 100 * active_customers / cohort_size AS retention_percent
FROM (
    SELECT year(cohort)::INT AS cohort_year, quarter(cohort)::INT AS cohort_quarter,
        date_diff('quarter', cohort, full_date)::INT AS quarters_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers
    FROM active JOIN sizes USING (cohort)
    GROUP BY ALL
)
