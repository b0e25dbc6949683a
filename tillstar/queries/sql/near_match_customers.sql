-- Two different texts are one edit apart if they agree before and after some place.
WITH unmatched AS (
    SELECT match_key, count(*) AS order_count FROM resolve_customer_by_name
    WHERE match_count = 0 AND match_key <> '' GROUP BY match_key
), known AS (
    SELECT customer_id, @match_key(name) AS match_key FROM silver_customers WHERE match_key <> ''
), cuts AS (
    SELECT match_key, left(match_key, place) AS head, substr(match_key, place + unnest([1, 2])) AS tail
    FROM (
        SELECT match_key, unnest(range(length(match_key) + 1)) AS place
        FROM (SELECT match_key FROM unmatched UNION SELECT match_key FROM known)
    )
)
SELECT *, count(*) OVER (PARTITION BY match_key) AS candidates
FROM (
    SELECT DISTINCT u.match_key, k.customer_id, u.order_count
    FROM unmatched u
    JOIN cuts a ON a.match_key = u.match_key
    JOIN cuts b ON b.head = a.head AND b.tail = a.tail
    JOIN known k ON k.match_key = b.match_key
)
