-- uses: newest_videos
WITH scored AS (
    SELECT video_id, title, artist_name, coalesce(agency, 'OTHER') AS agency, selection,
        coalesce(view_count, 0) AS views,
        greatest(coalesce(coalesce(report_date, snapshot_date) - published_at, 14), 0)::INT AS age_days,
        views / (age_days + 7) AS hot_score, views / (age_days + 1) AS views_per_day
    FROM newest_videos, (SELECT max(snapshot_date) AS report_date FROM artist_daily)
    WHERE selection = 'hot_mv' OR NOT EXISTS (FROM newest_videos WHERE selection = 'hot_mv')
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY list_position(['hot_mv', 'recent', 'top_views'], selection) NULLS LAST, hot_score DESC, row_id DESC
    ) = 1
)
SELECT row_number() OVER (ORDER BY round_even(hot_score, 2) DESC, video_id)::INT AS video_rank,
    * RENAME (views AS view_count)
FROM scored
QUALIFY video_rank <= 80
