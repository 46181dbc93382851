-- uses: charted_titles, active_tracks
SELECT c.artist_name_master, c.track_name, chart_rows, coalesce(t.track_id, hashed_id) AS track_id,
    CASE WHEN track_key = title_key THEN 'exact' WHEN track_key IS NOT NULL THEN 'contains' ELSE 'hashed' END AS method
FROM charted_titles c
LEFT JOIN active_tracks t ON t.artist_key = c.artist_key AND (
    track_key = title_key
    OR (length(track_key) >= 4 AND contains(title_key, track_key))
    OR (length(title_key) >= 4 AND contains(track_key, title_key))
)
QUALIFY row_number() OVER (
    PARTITION BY c.artist_name_master, c.track_name ORDER BY if(track_key = title_key, -master_place, master_place)
) = 1
