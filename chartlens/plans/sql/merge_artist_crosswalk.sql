-- uses: suggest_artist_owners
WITH merged AS (
    SELECT platform, external_artist_id, coalesce(m.observed_name, s.observed_name) AS observed_name,
        least(s.first_seen, m.first_seen) AS first_seen, greatest(s.last_seen, m.last_seen) AS last_seen,
        if(m.reason = 'chart_artist_name_master_unverified', 'candidate', 'confirmed') AS suggested_status,
        CASE
            WHEN m.reason IS NULL OR (s.match_status = 'confirmed' AND s.artist_name_en IS NOT NULL)
                THEN [s.artist_name_en, s.source_file, s.match_status, s.notes]
            WHEN m.suggested_name IS NOT NULL
                THEN [m.suggested_name, m.source_file, suggested_status, m.reason]
            WHEN s.match_status IN ('confirmed', 'candidate')
                THEN [s.artist_name_en, s.source_file, s.match_status, s.notes]
            ELSE [s.artist_name_en, s.source_file, 'unmatched', m.reason]
        END AS verdict
    FROM artist_crosswalk s FULL JOIN suggest_artist_owners m USING (platform, external_artist_id)
)
SELECT platform, external_artist_id, verdict[1] AS artist_name_en, verdict[2] AS source_file,
    verdict[3] AS match_status, observed_name, first_seen, last_seen, verdict[4] AS notes
FROM merged
