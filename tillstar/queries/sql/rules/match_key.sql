coalesce(array_to_string(list_sort(regexp_extract_all(lower($cell), '[^\t-\r\x{85}\p{Z}]+')), ' '), '')
