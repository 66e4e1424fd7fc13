WITH /*current_exports*/
SELECT file_id, line_no,
       CASE WHEN geography = '' THEN NULL ELSE geography END AS country,
       CASE WHEN views IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE views END AS views
FROM read_geography
