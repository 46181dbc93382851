-- uses: current_artists
SELECT regexp_replace(lower(coalesce(artist_name_en, '')), '[^a-z0-9]', '', 'g') AS match_key,
    list(artist_name_en ORDER BY artist_name_en) AS names, any_value(source_file) AS source_file
FROM current_artists
WHERE match_key != ''
GROUP BY match_key
