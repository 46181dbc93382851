SELECT * FROM artist_daily
QUALIFY row_number() OVER (PARTITION BY snapshot_date, agency, artist_name ORDER BY row_id DESC) = 1
