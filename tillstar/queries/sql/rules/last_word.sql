nullif(regexp_extract($cell, '[^\t-\r\x{85}\p{Z}]+$'), '')
