-- uses: track_daily_counters
SELECT t.snapshot_date, t.track_id,
    t.view_count - w.view_count AS views_7d, t.like_count - w.like_count AS likes_7d,
    t.comment_count - w.comment_count AS comments_7d,
    t.view_count - m.view_count AS views_28d, t.like_count - m.like_count AS likes_28d,
    t.comment_count - m.comment_count AS comments_28d,
    CASE WHEN w.view_count > f.view_count THEN views_7d / (w.view_count - f.view_count) - 1 END AS weekly_growth
FROM track_daily_counters t
LEFT JOIN track_daily_counters w ON w.track_id = t.track_id AND w.snapshot_date = t.snapshot_date - 7
LEFT JOIN track_daily_counters f ON f.track_id = t.track_id AND f.snapshot_date = t.snapshot_date - 14
LEFT JOIN track_daily_counters m ON m.track_id = t.track_id AND m.snapshot_date = t.snapshot_date - 28
