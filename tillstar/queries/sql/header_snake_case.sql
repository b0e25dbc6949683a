SELECT file_id, position::INT AS position, header,
    lower(regexp_replace(
        regexp_replace(
            regexp_replace(replace(header, ' ', ''), '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
            '([a-z0-9])([A-Z])', '\1_\2', 'g'
        ),
        '[-\t-\r\x{85}\p{Z}]+', '_', 'g'
    )) AS column_name
FROM (
    SELECT file_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS position
    FROM file_records WHERE record_no = 0
)
