-- uses: csv_lines
-- One row per record of every current CSV file, with its cells by header as text and under each stricter reading.
WITH records AS (
    SELECT r.* REPLACE (list_resize(r.cells, len(h.cells)) AS cells), h.cells AS header
    FROM csv_lines r JOIN csv_lines h ON h.file_id = r.file_id AND h.line_number = 1 AND r.line_number > 1
)
SELECT feed, request_key, (file_id, line_number) AS arrival, regexp_matches(request_key, '^\d.*\.csv$') AS is_dated,
    map(header, cells) AS texts,
    map(header, [try_cast(regexp_extract(c, '^-?\d+$') AS BIGINT) FOR c IN cells]) AS integers,
    map(header, [try_cast(regexp_extract(c, '^-?\d+(\.\d+)?(e[-+]?\d+)?$') AS DOUBLE) FOR c IN cells]) AS decimals,
    map(header, [try_cast(regexp_extract(c, '^\d{4}-\d\d-\d\d$') AS DATE) FOR c IN cells]) AS dates
FROM records
