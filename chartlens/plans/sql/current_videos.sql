SELECT * FROM video_daily
QUALIFY row_number() OVER (PARTITION BY snapshot_date, video_id, selection ORDER BY row_id DESC) = 1
