-- uses: refresh_dimensions, load_artist_fact, load_country_chart_fact, load_daily_chart_fact
-- uses: load_video_fact, load_share_price_fact, load_song_rank_fact
SELECT 'dim_artist' AS table_name, count(*) AS row_count, NULL::DATE AS first_date, NULL::DATE AS last_date
FROM refresh_dimensions
UNION ALL SELECT 'dim_track', count(*), NULL, NULL FROM tracks
UNION ALL SELECT 'fact_artist_daily', count(*), min(snapshot_date), max(snapshot_date) FROM load_artist_fact
UNION ALL SELECT 'fact_apple_chart_daily', count(*), min(snapshot_date), max(snapshot_date) FROM load_country_chart_fact
UNION ALL SELECT 'fact_line_chart_daily', count(*), min(snapshot_date), max(snapshot_date) FROM load_daily_chart_fact
UNION ALL SELECT 'fact_youtube_video_daily', count(*), min(snapshot_date), max(snapshot_date) FROM load_video_fact
UNION ALL SELECT 'fact_stock_price_daily', count(*), min(snapshot_date), max(snapshot_date) FROM load_share_price_fact
UNION ALL SELECT 'fact_song_rank_daily', count(*), min(snapshot_date), max(snapshot_date) FROM load_song_rank_fact
