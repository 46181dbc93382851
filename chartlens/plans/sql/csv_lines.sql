-- The header and the records of every current CSV file, each as a list of cells.
WITH files AS (
    SELECT feed, file_id, request_key, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM landed_files
    WHERE starts_with(feed, 'csv_')
    QUALIFY row_number() OVER (PARTITION BY feed, request_key ORDER BY file_id DESC) = 1
), lines AS (
    SELECT feed, file_id, request_key, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line FROM files
)
SELECT *,
    list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda cell: nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
FROM lines
