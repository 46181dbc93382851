-- Every column of the five snapshot facts, with its type and with the fact's feed and key.
WITH facts(table_name, feed, key_columns) AS (VALUES
    ('fact_artist_daily', 'csv_artist_daily', ['snapshot_date', 'agency', 'artist_name']),
    ('fact_apple_chart_daily', 'csv_apple_chart', ['snapshot_date', 'chart_id', 'chart_rank']),
    ('fact_line_chart_daily', 'csv_line_chart', ['snapshot_date', 'chart_id', 'chart_rank', 'line_track_id']),
    ('fact_youtube_video_daily', 'csv_video_daily', ['snapshot_date', 'video_id', 'selection']),
    ('fact_stock_price_daily', 'csv_stock_daily', ['snapshot_date', 'agency'])
), described AS (
    SELECT 'csv_artist_daily' AS feed, column_name, column_type FROM (DESCRIBE artist_daily)
    UNION ALL SELECT 'csv_apple_chart', column_name, column_type FROM (DESCRIBE apple_chart)
    UNION ALL SELECT 'csv_line_chart', column_name, column_type FROM (DESCRIBE line_chart)
    UNION ALL SELECT 'csv_video_daily', column_name, column_type FROM (DESCRIBE video_daily)
    UNION ALL SELECT 'csv_stock_daily', column_name, column_type FROM (DESCRIBE stock_daily)
)
SELECT table_name, feed, column_name, column_type, list_position(key_columns, column_name) AS key_place
FROM facts JOIN described USING (feed)
WHERE column_name NOT IN ('row_id', 'landed_at')
