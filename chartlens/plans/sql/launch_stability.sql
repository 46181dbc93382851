-- uses: video_days
WITH launches AS (
    SELECT * FROM video_days
    WHERE snapshot_date = published_at + 7 AND category_id = '10' AND view_count IS NOT NULL
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY video_id)
)
SELECT artist_name, count(*) AS launches, avg(view_count) AS mean_views, median(view_count)::DOUBLE AS median_views,
    stddev_samp(view_count) / nullif(mean_views, 0) AS variation
FROM launches
GROUP BY artist_name
