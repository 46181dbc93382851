-- Every pool artist's score and rank on every day, from the rows that had landed by the end of that day in UTC.
-- uses: all_chart_rows, current_artists
WITH days AS (
    SELECT DISTINCT snapshot_date AS as_of FROM apple_chart
), known AS (
    SELECT as_of, r.*
    FROM all_chart_rows r
    JOIN days ON snapshot_date <= as_of AND (platform = 'spaceshower' OR as_of - snapshot_date <= 6)
    WHERE coalesce(make_timestamp(epoch_us(landed_at))::DATE, snapshot_date) <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, platform, snapshot_date, chart_id, chart_rank ORDER BY row_id DESC) = 1
), places AS (
    SELECT *, concat_ws('_', platform, country) AS source,
        count(*) OVER (PARTITION BY as_of, platform, snapshot_date, chart_id) AS chart_size,
        CASE WHEN chart_rank IS NULL THEN 0 ELSE greatest(chart_size - chart_rank + 1, 1) END AS points
    FROM known
    QUALIFY platform != 'spaceshower'
        OR dense_rank() OVER (PARTITION BY as_of, platform, chart_id ORDER BY snapshot_date DESC) <= 2
), momentum AS (
    SELECT as_of, artist_name_master AS artist_name, sum(points) AS points, count(DISTINCT source) AS platforms_hit
    FROM places
    WHERE source IN ('apple_jp', 'apple_kr', 'line', 'spaceshower')
        AND (platform != 'apple' OR in_genre OR agency IS NOT NULL)
    GROUP BY ALL
), audience AS (
    SELECT snapshot_date AS as_of, artist_name, youtube_subscribers
    FROM artist_daily
    WHERE agency = 'OTHER' AND coalesce(make_timestamp(epoch_us(landed_at))::DATE, snapshot_date) <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, artist_name ORDER BY row_id DESC) = 1
), signals AS (
    SELECT as_of, artist_name, coalesce(points, 0) AS points, coalesce(platforms_hit, 0) AS platforms_hit,
        ln(1 + greatest(youtube_subscribers, 0)) AS size
    FROM (SELECT artist_name_en AS artist_name FROM current_artists WHERE agency = 'OTHER')
    CROSS JOIN days
    LEFT JOIN momentum USING (as_of, artist_name)
    LEFT JOIN audience USING (as_of, artist_name)
), scored AS (
    SELECT *,
        coalesce((points - min(points) OVER day) / nullif(max(points) OVER day - min(points) OVER day, 0), 0)
            AS chart_norm,
        CASE WHEN max(size) OVER day > 0
            THEN coalesce((size - min(size) OVER day) / nullif(max(size) OVER day - min(size) OVER day, 0), 0)
        END AS subscribers_norm,
        coalesce(0.7 * chart_norm + 0.3 * subscribers_norm, chart_norm) AS score
    FROM signals
    WINDOW day AS (PARTITION BY as_of)
)
SELECT as_of, artist_name, score,
    row_number() OVER (PARTITION BY as_of ORDER BY round_even(score, 6) DESC, platforms_hit DESC, artist_name)
        AS pool_rank
FROM scored
