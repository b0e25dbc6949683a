WITH records AS (
    SELECT own_key, row_id, received_at, name, city, @title(customer_type) AS kind,
        [@match_key(name), @match_key(city), kind] AS content
    FROM customer_cells WHERE own_key IS NOT NULL
), changes AS (
    SELECT * FROM records
    QUALIFY content IS DISTINCT FROM (lag(content) OVER (PARTITION BY own_key ORDER BY received_at, row_id))
)
SELECT own_key AS customer_id, row_number() OVER in_time AS version, name, city, kind AS customer_type,
    make_timestamp(epoch_us(received_at)) AS valid_from,
    make_timestamp(epoch_us(lead(received_at) OVER in_time)) AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY own_key ORDER BY received_at, row_id)
