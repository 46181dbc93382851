-- uses: current_snapshots
SELECT * FROM current_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM artist_daily)
