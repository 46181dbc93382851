SELECT *,
    regexp_replace(lower(coalesce(artist_name_en, '')), '[^a-z0-9]', '', 'g') AS artist_key,
    regexp_replace(lower(coalesce(track_name, '')), '[^a-z0-9]', '', 'g') AS track_key,
    row_number() OVER (
        ORDER BY agency NULLS FIRST, artist_name_en NULLS FIRST, track_name NULLS FIRST, track_id
    ) AS master_place
FROM tracks
WHERE coalesce(status, 'active') = 'active'
