-- Record 0 is the header.
WITH files AS (
    SELECT file_id, [
        line FOR line IN regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', ''), '("([^"]|"")*")?[^,\r\n]*(,("([^"]|"")*")?[^,\r\n]*)*'
        ) IF NOT regexp_full_match(line, '[ \t]*')
    ] AS lines
    FROM export_files
)
SELECT file_id, place - 1 AS record_no, [
    CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(line || ',', '(("([^"]|"")*")?[^,]*),', 1)
] AS cells
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files)
