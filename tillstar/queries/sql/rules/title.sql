array_to_string(
    [
        IF(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:])
        FOR run IN regexp_extract_all(@strip($cell), '[\p{Lu}\p{Ll}\p{Lt}]+|(?s:.)')
    ],
    ''
)
