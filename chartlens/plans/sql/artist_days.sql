SELECT *, coalesce(wikipedia_pv_ja, 0) + coalesce(wikipedia_pv_en, 0) AS pageviews
FROM artist_daily
QUALIFY row_number() OVER (PARTITION BY snapshot_date, artist_name ORDER BY row_id DESC) = 1
