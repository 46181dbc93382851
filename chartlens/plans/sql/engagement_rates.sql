-- uses: video_days
SELECT t.snapshot_date, t.video_id, (t.snapshot_date - e.snapshot_date)::INT AS window_days,
    t.view_count - e.view_count AS views_gain, t.like_count - e.like_count AS likes_gain,
    t.comment_count - e.comment_count AS comments_gain,
    CASE WHEN views_gain > 0 THEN likes_gain / views_gain END AS like_rate,
    CASE WHEN views_gain > 0 THEN comments_gain / views_gain END AS comment_rate,
    CASE WHEN views_gain > 0 THEN (likes_gain + comments_gain) / views_gain END AS engagement_rate
FROM video_days t JOIN video_days e ON e.video_id = t.video_id AND t.snapshot_date - e.snapshot_date IN (7, 28)
