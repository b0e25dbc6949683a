WITH RECURSIVE records AS (
    SELECT DISTINCT own_key, nullif(@match_key(name), '') AS name, nullif(@match_key(city), '') AS city
    FROM customer_cells WHERE own_key IS NOT NULL
), links AS (
    SELECT a.own_key AS one, b.own_key AS other FROM records a JOIN records b USING (name, city)
), reached AS (
    SELECT own_key AS customer_id, own_key AS member FROM records
    UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.one = r.member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
