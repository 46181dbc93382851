-- uses: pageview_surges
WITH promotions (name, day) AS (
    SELECT artist_name_en, release_date FROM tracks UNION SELECT artist_name, published_at FROM video_daily
), dated AS (
    SELECT *, (SELECT max(day) FROM promotions WHERE name = artist_name AND day <= snapshot_date) AS last_promotion
    FROM pageview_surges
)
SELECT *, coalesce(snapshot_date - last_promotion > 14, true) AS is_organic FROM dated
