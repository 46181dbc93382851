-- uses: refresh_dimensions, load_artist_fact, load_country_chart_fact, load_daily_chart_fact, load_video_fact
-- uses: load_share_price_fact, load_song_rank_fact, current_weekly_rows, index_rebalance
WITH shown (object_name, snapshot_date, subscribers) AS (
    SELECT 'dim_artist', NULL::DATE, NULL::BIGINT FROM refresh_dimensions
    UNION ALL SELECT 'dim_track', NULL, NULL FROM tracks
    UNION ALL SELECT 'fact_artist_daily', snapshot_date, NULL FROM load_artist_fact
    UNION ALL SELECT 'fact_apple_chart_daily', snapshot_date, NULL FROM load_country_chart_fact
    UNION ALL SELECT 'fact_line_chart_daily', snapshot_date, NULL FROM load_daily_chart_fact
    UNION ALL SELECT 'fact_youtube_video_daily', snapshot_date, NULL FROM load_video_fact
    UNION ALL SELECT 'fact_stock_price_daily', snapshot_date, NULL FROM load_share_price_fact
    UNION ALL SELECT 'fact_song_rank_daily', snapshot_date, NULL FROM load_song_rank_fact
    UNION ALL SELECT 'fact_spaceshower_chart_weekly', snapshot_date, NULL FROM current_weekly_rows
    UNION ALL SELECT 'fact_index_daily', as_of, NULL FROM index_rebalance
    UNION ALL
    SELECT 'v_artist_daily_with_lag', snapshot_date,
        lag(youtube_subscribers) OVER (PARTITION BY agency, artist_name ORDER BY snapshot_date)
    FROM load_artist_fact
    UNION ALL
    SELECT 'v_artist_metrics_7d', t.snapshot_date, t.youtube_subscribers - w.youtube_subscribers
    FROM load_artist_fact t
    LEFT JOIN load_artist_fact w
        ON w.agency = t.agency AND w.artist_name = t.artist_name AND w.snapshot_date = t.snapshot_date - 7
    UNION ALL
    SELECT 'v_agency_power_daily', snapshot_date, sum(youtube_subscribers)
    FROM load_artist_fact
    GROUP BY snapshot_date, agency
    UNION ALL
    SELECT 'v_song_rank_latest', snapshot_date, NULL
    FROM load_song_rank_fact
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
), objects AS (
    SELECT unnest([
        'dim_artist', 'dim_track', 'fact_artist_daily', 'fact_apple_chart_daily', 'fact_line_chart_daily',
        'fact_youtube_video_daily', 'fact_stock_price_daily', 'fact_song_rank_daily', 'fact_spaceshower_chart_weekly',
        'fact_index_daily', 'v_artist_daily_with_lag', 'v_artist_metrics_7d', 'v_agency_power_daily',
        'v_song_rank_latest'
    ]) AS object_name
)
SELECT o.object_name, snapshot_date, if(starts_with(o.object_name, 'v_'), 'view', 'table') AS kind,
    count(s.object_name) AS row_count, sum(subscribers)::BIGINT AS subscribers
FROM objects o LEFT JOIN shown s ON s.object_name = o.object_name
GROUP BY o.object_name, snapshot_date
