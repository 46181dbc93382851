-- uses: current_snapshots
SELECT snapshot_date, agency, artist_name, sub_agency, youtube_subscribers, youtube_total_views,
    lag(youtube_subscribers) OVER series AS youtube_subscribers_prev,
    lag(youtube_total_views) OVER series AS youtube_total_views_prev
FROM current_snapshots
WINDOW series AS (PARTITION BY agency, artist_name ORDER BY snapshot_date)
