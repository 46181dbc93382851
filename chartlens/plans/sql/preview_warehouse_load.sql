-- uses: csv_records, fact_columns
-- Both sides are taken apart into one row per cell, as text, so that one comparison serves all five facts.
WITH history AS (
    SELECT 'csv_artist_daily' AS feed, to_json(t) AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM artist_daily) t
    UNION SELECT 'csv_apple_chart', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM apple_chart) t
    UNION SELECT 'csv_line_chart', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM line_chart) t
    UNION SELECT 'csv_video_daily', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM video_daily) t
    UNION SELECT 'csv_stock_daily', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_daily) t
), cells AS (
    SELECT 'stored' AS side, ((cells ->> 'row_id')::BIGINT, 0::BIGINT) AS arrival, c.*, cells ->> column_name AS cell
    FROM history JOIN fact_columns c USING (feed)
    UNION ALL
    SELECT 'landed', arrival, c.*,
        CASE
            WHEN column_name = 'thumbnail_url' AND NOT map_contains(texts, column_name)
                THEN 'https://img.video.example/vi/' || texts['video_id'] || '/mqdefault.jpg'
            WHEN column_type = 'BOOLEAN' THEN ((lower(texts[column_name]) IN ('1', 'true', 'yes')) IS TRUE)::VARCHAR
            WHEN column_type = 'INTEGER' THEN try_cast(integers[column_name] AS INTEGER)::VARCHAR
            WHEN column_type = 'BIGINT' THEN integers[column_name]::VARCHAR
            WHEN column_type = 'DOUBLE' THEN decimals[column_name]::VARCHAR
            WHEN column_type = 'DATE' THEN dates[column_name]::VARCHAR
            ELSE texts[column_name]
        END
    FROM csv_records JOIN fact_columns c USING (feed) WHERE is_dated
), winners AS (
    SELECT side, table_name, arrival, list(cell ORDER BY key_place) AS whole_key
    FROM cells WHERE key_place IS NOT NULL
    GROUP BY side, table_name, arrival HAVING count(cell) = count(*)
    QUALIFY row_number() OVER (PARTITION BY side, table_name, whole_key ORDER BY arrival DESC) = 1
), kept AS (
    SELECT * FROM cells JOIN winners USING (side, table_name, arrival) WHERE key_place IS NULL
)
SELECT table_name, whole_key[1]::DATE AS snapshot_date, column_name, count(*) - count(s.side) AS new_keys,
    count(s.side) AS stored_keys, count(s.side) FILTER (s.cell IS NULL AND l.cell IS NOT NULL) AS filled,
    count(*) FILTER (s.cell != l.cell) AS changed, count(s.cell) FILTER (l.cell IS NULL) AS erased
FROM (FROM kept WHERE side = 'landed') l
LEFT JOIN (FROM kept WHERE side = 'stored') s USING (table_name, whole_key, column_name)
GROUP BY ALL
