"""Reference implementations of the corpus queries in plain DuckDB SQL, with none of their optimisations."""

_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

BOILERPLATE_FREE_DOCUMENTS_SQL = """
WITH
pages AS (
    SELECT row_number() OVER () AS page, source, text, count(*) OVER (PARTITION BY source) AS total
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL ORDER BY ALL)
),
lines AS MATERIALIZED (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT *, unnest(split(text, chr(10))) AS line, generate_subscripts(split(text, chr(10)), 1) AS place FROM pages
    )
),
counted AS (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS present FROM lines),
judged AS (SELECT *, bare != '' AND present >= 5 AND present / total > 0.05 AS goes FROM counted),
cleaned AS (
    SELECT source, text, count(*) FILTER (goes) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS kept
    FROM judged GROUP BY ALL
)
SELECT doc_id, d.source, kept AS text, coalesce(n_dropped, 0)::INTEGER AS n_dropped
FROM documents d LEFT JOIN cleaned c ON c.text = d.text AND c.source IS NOT DISTINCT FROM d.source
"""

ARCHIVED_PAGES_SQL = """
WITH
payloads AS (SELECT page_id, strlen(coalesce(html, '')) AS size, sha256(coalesce(html, '')) AS digest FROM pages),
originals AS (SELECT *, IF(size >= 100, min(page_id) OVER (PARTITION BY digest), page_id) AS original FROM payloads)
SELECT page_id, size AS payload_bytes, digest AS payload_digest,
    IF(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM originals
"""

NEAREST_EMBEDDINGS_SQL = """
WITH
vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

_WORDS_EXPR = rf"coalesce(regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
worded AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run, size))
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
