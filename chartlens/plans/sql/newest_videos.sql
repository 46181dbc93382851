-- uses: current_videos
SELECT * FROM current_videos WHERE snapshot_date = (SELECT max(snapshot_date) FROM video_daily)
