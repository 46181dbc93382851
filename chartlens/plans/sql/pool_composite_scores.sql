-- uses: artist_chart_momentum, current_snapshots
WITH signals AS (
    SELECT m.*, youtube_subscribers, chart_points AS points, ln(1 + greatest(youtube_subscribers, 0)) AS size
    FROM artist_chart_momentum m
    LEFT JOIN current_snapshots s ON s.snapshot_date = as_of AND s.artist_name = m.artist_name AND s.agency = 'OTHER'
), scored AS (
    SELECT * EXCLUDE (points, size),
        coalesce((points - min(points) OVER day) / nullif(max(points) OVER day - min(points) OVER day, 0), 0)
            AS chart_norm,
        CASE WHEN max(size) OVER day > 0
            THEN coalesce((size - min(size) OVER day) / nullif(max(size) OVER day - min(size) OVER day, 0), 0)
        END AS subscribers_norm,
        coalesce(0.7 * chart_norm + 0.3 * subscribers_norm, chart_norm) AS score
    FROM signals
    WINDOW day AS (PARTITION BY as_of)
)
SELECT *,
    row_number() OVER (PARTITION BY as_of ORDER BY round_even(score, 6) DESC, platforms_hit DESC, artist_name)::INT
        AS pool_rank
FROM scored
