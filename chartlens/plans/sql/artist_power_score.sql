-- uses: artist_days, artist_growth_metrics, current_entries
WITH signals AS (
    SELECT snapshot_date, artist_name, agency, youtube_subscribers AS s, views_28d AS v, pageviews AS p,
        (
            SELECT count(*) FROM current_entries e
            WHERE artist_name_master = d.artist_name AND e.snapshot_date BETWEEN d.snapshot_date - 6 AND d.snapshot_date
        ) AS c
    FROM artist_days d JOIN artist_growth_metrics USING (snapshot_date, artist_name)
    WHERE isodow(snapshot_date) = 1
)
SELECT snapshot_date, artist_name, agency,
    coalesce((s - min(s) OVER week) / nullif(max(s) OVER week - min(s) OVER week, 0), 0) AS subscribers_norm,
    coalesce((v - min(v) OVER week) / nullif(max(v) OVER week - min(v) OVER week, 0), 0) AS views_norm,
    coalesce((p - min(p) OVER week) / nullif(max(p) OVER week - min(p) OVER week, 0), 0) AS pageviews_norm,
    coalesce((c - min(c) OVER week) / nullif(max(c) OVER week - min(c) OVER week, 0), 0) AS chart_norm,
    0.5 * subscribers_norm + 0.5 * (views_norm + pageviews_norm + chart_norm) / 3 AS score
FROM signals
WINDOW week AS (PARTITION BY snapshot_date)
