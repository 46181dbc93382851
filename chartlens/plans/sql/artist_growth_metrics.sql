-- uses: artist_days
SELECT t.snapshot_date, t.artist_name, t.youtube_subscribers - m.youtube_subscribers AS subscribers_28d,
    t.youtube_total_views - m.youtube_total_views AS views_28d,
    t.youtube_total_views - w.youtube_total_views AS views_7d,
    CASE WHEN w.youtube_total_views > f.youtube_total_views
        THEN views_7d / (w.youtube_total_views - f.youtube_total_views) - 1
    END AS weekly_growth,
    CASE WHEN t.youtube_subscribers > 0 THEN t.youtube_total_views / t.youtube_subscribers END AS views_per_subscriber
FROM artist_days t
LEFT JOIN artist_days w ON w.artist_name = t.artist_name AND w.snapshot_date = t.snapshot_date - 7
LEFT JOIN artist_days f ON f.artist_name = t.artist_name AND f.snapshot_date = t.snapshot_date - 14
LEFT JOIN artist_days m ON m.artist_name = t.artist_name AND m.snapshot_date = t.snapshot_date - 28
