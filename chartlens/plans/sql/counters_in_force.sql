-- uses: track_daily_counters
SELECT as_of, c.* EXCLUDE (snapshot_date)
FROM (SELECT DISTINCT snapshot_date AS as_of FROM apple_chart)
ASOF JOIN (SELECT DISTINCT snapshot_date AS video_date FROM video_daily) ON as_of >= video_date
JOIN track_daily_counters c ON c.snapshot_date = video_date
