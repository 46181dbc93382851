-- uses: current_entries
SELECT artist_name_master, track_name, count(*) AS chart_rows,
    regexp_replace(lower(coalesce(artist_name_master, '')), '[^a-z0-9]', '', 'g') AS artist_key,
    regexp_replace(lower(coalesce(track_name, '')), '[^a-z0-9]', '', 'g') AS title_key,
    'trk_' || sha1(artist_key || '|' || title_key)[1:12] AS hashed_id
FROM current_entries
WHERE artist_name_master IS NOT NULL AND track_name IS NOT NULL
GROUP BY artist_name_master, track_name
