-- uses: artist_days
SELECT t.snapshot_date, t.artist_name, t.pageviews, w.pageviews AS previous_pageviews
FROM artist_days t JOIN artist_days w ON w.artist_name = t.artist_name AND w.snapshot_date = t.snapshot_date - 7
WHERE w.pageviews > 0 AND t.pageviews >= 3 * w.pageviews
