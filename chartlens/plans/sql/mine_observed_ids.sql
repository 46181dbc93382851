-- uses: current_entries
SELECT entity, platform, external_id, min(chart_date) AS first_seen, max(chart_date) AS last_seen,
    any_value(artist_name_local ORDER BY snapshot_date DESC, row_id DESC) AS observed_artist_name,
    any_value(track_name ORDER BY snapshot_date DESC, row_id DESC) FILTER (entity = 'track') AS observed_track_name,
    any_value(artist_name_master ORDER BY snapshot_date DESC, row_id DESC) AS chart_master_name
FROM (
    SELECT *, unnest(['artist', 'track']) AS entity, unnest([external_artist_id, external_track_id]) AS external_id
    FROM current_entries
)
WHERE external_id IS NOT NULL
GROUP BY entity, platform, external_id
