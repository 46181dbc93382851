-- uses: current_artists
SELECT x.platform, x.external_artist_id, x.artist_name_en, x.match_status, a.agency, a.sub_agency
FROM artist_crosswalk x LEFT JOIN current_artists a USING (artist_name_en)
WHERE x.match_status IN ('confirmed', 'candidate') AND x.artist_name_en IS NOT NULL
