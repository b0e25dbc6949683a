CASE WHEN $cell NOT IN (
    '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
) THEN $cell END
