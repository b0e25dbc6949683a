[
    CAST(CASE
        WHEN contains(day, '0000') THEN NULL
        WHEN regexp_full_match(day, '\d{4}-\d\d?-\d\d?') THEN try_strptime(day, '%Y-%m-%d')
        WHEN regexp_full_match(day, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(day, '%d.%m.%Y')
        WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%d/%m/%Y')
    END AS DATE)
    FOR day IN [@strip($cell)]
][1]
