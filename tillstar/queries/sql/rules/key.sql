[
    [
        CAST(CAST(
            CASE WHEN regexp_full_match(digits.bare, '[0-9a-fA-F]{32}') THEN digits.bare
            ELSE digits.hash[1:12] || '5' || digits.hash[14:16]
                || hex(8 + ('0x' || digits.hash[17])::INT % 4) || digits.hash[18:32] END
        AS UUID) AS VARCHAR)
        FOR digits IN [{
            'bare': replace(trim(replace(replace(spelling, 'urn:', ''), 'uuid:', ''), '{}'), '-', ''),
            'hash': sha1(unhex('550e8400e29b41d4a716446655440000') || encode(spelling))
        }]
    ][1]
    FOR spelling IN [regexp_replace(@strip($cell), '\.0$', '')]
][1]
