-- uses: artist_days, video_days, engagement_rates
WITH reactions AS (
    SELECT snapshot_date, artist_name,
        CASE WHEN sum(views_gain) > 0 THEN sum(likes_gain + comments_gain) / sum(views_gain) END AS e
    FROM engagement_rates JOIN video_days USING (snapshot_date, video_id)
    WHERE window_days = 7 AND views_gain + likes_gain + comments_gain IS NOT NULL
    GROUP BY ALL
), signals AS (
    SELECT snapshot_date, artist_name, youtube_subscribers AS s, youtube_total_views AS v, pageviews AS p, e,
        CASE WHEN s > 0 THEN v / s END AS a
    FROM artist_days LEFT JOIN reactions USING (snapshot_date, artist_name)
    WHERE isodow(snapshot_date) = 1
)
SELECT snapshot_date, artist_name,
    (
        coalesce((s - min(s) OVER week) / nullif(max(s) OVER week - min(s) OVER week, 0), 0)
        + coalesce((v - min(v) OVER week) / nullif(max(v) OVER week - min(v) OVER week, 0), 0)
        + coalesce((p - min(p) OVER week) / nullif(max(p) OVER week - min(p) OVER week, 0), 0)
    ) / 3 AS reach,
    coalesce((e - min(e) OVER week) / nullif(max(e) OVER week - min(e) OVER week, 0), 0) AS engagement,
    coalesce((a - min(a) OVER week) / nullif(max(a) OVER week - min(a) OVER week, 0), 0) AS affinity,
    (reach + engagement + affinity) / 3 AS score
FROM signals
WINDOW week AS (PARTITION BY snapshot_date)
