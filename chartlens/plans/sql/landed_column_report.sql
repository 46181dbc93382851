-- uses: csv_lines, fact_columns
WITH records AS (
    SELECT r.feed, r.request_key AS file_name, r.cells, h.cells AS header
    FROM csv_lines r JOIN csv_lines h ON h.file_id = r.file_id AND h.line_number = 1 AND r.line_number > 1
    WHERE r.feed IN (SELECT feed FROM fact_columns) AND regexp_matches(r.request_key, '^\d.*\.csv$')
), placed AS (
    SELECT *, unnest(generate_series(1, greatest(len(header), len(cells)))) AS place FROM records
), named AS (
    SELECT feed, file_name, header, place, if(place <= len(header), coalesce(header[place], ''), NULL) AS column_name,
        cells[place] AS cell
    FROM placed
    UNION ALL
    SELECT feed, file_name, header, NULL, column_name, NULL
    FROM records JOIN fact_columns USING (feed) WHERE NOT list_contains(header, column_name)
), judged AS (
    SELECT *,
        CASE
            WHEN place IS NULL THEN 'absent'
            WHEN column_name IS NULL THEN 'surplus'
            WHEN column_type IS NULL THEN 'ignored'
            WHEN list_position(header, column_name) < place THEN 'repeated'
            ELSE 'read'
        END AS status,
        CASE column_type
            WHEN 'INTEGER' THEN try_cast(regexp_extract(cell, '^-?\d+$') AS INTEGER) IS NULL
            WHEN 'BIGINT' THEN try_cast(regexp_extract(cell, '^-?\d+$') AS BIGINT) IS NULL
            WHEN 'DOUBLE' THEN NOT regexp_full_match(cell, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
            WHEN 'DATE' THEN try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL OR cell LIKE '0000%'
        END AS misfits
    FROM named LEFT JOIN fact_columns USING (feed, column_name)
)
SELECT feed, file_name, place::INTEGER AS "position", column_name, status, count(*) AS records, count(cell) AS filled,
    count(cell) FILTER (status = 'read' AND misfits) AS unreadable,
    min(cell) FILTER (status = 'read' AND misfits) AS example, key_place IS NOT NULL AS is_key
FROM judged
GROUP BY ALL
