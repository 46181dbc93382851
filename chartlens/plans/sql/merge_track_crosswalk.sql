-- uses: mine_observed_ids, merge_artist_crosswalk
WITH aliases AS (
    SELECT *, unnest([observed_name, artist_name_en]) AS alias
    FROM merge_artist_crosswalk
    WHERE match_status IN ('confirmed', 'candidate') AND artist_name_en IS NOT NULL
), mined AS (
    SELECT t.*, t.external_id AS external_track_id, a.artist_name_en, a.source_file, a.match_status
    FROM mine_observed_ids t
    LEFT JOIN aliases a ON a.platform = t.platform
        AND regexp_replace(lower(coalesce(a.alias, '')), '[^a-z0-9]', '', 'g')
            = nullif(regexp_replace(lower(coalesce(t.observed_artist_name, '')), '[^a-z0-9]', '', 'g'), '')
    WHERE entity = 'track'
    QUALIFY row_number() OVER (PARTITION BY t.platform, t.external_id ORDER BY a.external_artist_id DESC) = 1
), merged AS (
    SELECT platform, external_track_id, coalesce(s.track_name, m.observed_track_name) AS track_name,
        coalesce(m.observed_artist_name, s.observed_artist_name) AS observed_artist_name,
        coalesce(m.observed_track_name, s.observed_track_name) AS observed_track_name,
        least(s.first_seen, m.first_seen) AS first_seen, greatest(s.last_seen, m.last_seen) AS last_seen,
        CASE
            WHEN m.entity IS NULL OR (s.match_status = 'confirmed' AND s.artist_name_en IS NOT NULL)
                THEN [s.artist_name_en, s.source_file, s.match_status, s.notes]
            WHEN m.chart_master_name IS NOT NULL
                THEN [m.chart_master_name, s.source_file, 'confirmed', 'chart_artist_name_master']
            WHEN m.artist_name_en IS NOT NULL THEN [m.artist_name_en, m.source_file, m.match_status, s.notes]
            WHEN s.match_status IN ('confirmed', 'candidate')
                THEN [s.artist_name_en, s.source_file, s.match_status, s.notes]
            ELSE [s.artist_name_en, s.source_file, 'unmatched', s.notes]
        END AS verdict
    FROM track_crosswalk s FULL JOIN mined m USING (platform, external_track_id)
)
SELECT platform, external_track_id, verdict[1] AS artist_name_en, track_name, verdict[2] AS source_file,
    verdict[3] AS match_status, observed_artist_name, observed_track_name, first_seen, last_seen, verdict[4] AS notes
FROM merged
