-- uses: suggest_artist_owners, merge_artist_crosswalk, current_artists
SELECT platform, external_artist_id, suggested_name AS suggested_artist_name_en, s.source_file AS suggested_source_file,
    a.agency AS suggested_agency, m.artist_name_en, m.match_status, m.observed_name, m.first_seen, m.last_seen, m.notes
FROM suggest_artist_owners s
JOIN merge_artist_crosswalk m USING (platform, external_artist_id)
LEFT JOIN current_artists a ON a.artist_name_en = suggested_name AND reason NOT LIKE '%unverified'
