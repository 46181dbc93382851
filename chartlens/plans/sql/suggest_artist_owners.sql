-- uses: mine_observed_ids, current_artists, roster_keys
WITH ids AS (
    SELECT *,
        regexp_replace(lower(coalesce(observed_artist_name, '')), '[^a-z0-9]', '', 'g') AS observed_key,
        regexp_replace(lower(coalesce(chart_master_name, '')), '[^a-z0-9]', '', 'g') AS credited_key
    FROM mine_observed_ids
    WHERE entity = 'artist'
), options AS (
    SELECT ids.*, 1 AS step, row_id, artist_name_en AS suggested_name, source_file, 'apple_artist_id' AS reason
    FROM ids JOIN current_artists ON platform = 'apple' AND external_id = apple_artist_id
    UNION ALL
    SELECT ids.*, 2, 0, names[1], source_file, 'exact_name'
    FROM ids JOIN roster_keys ON match_key = observed_key AND len(names) = 1
    UNION ALL
    SELECT ids.*, 3, 0, names[1], source_file, 'chart_artist_name_master'
    FROM ids JOIN roster_keys ON match_key = credited_key AND len(names) = 1
    UNION ALL
    SELECT *, 4, 0, chart_master_name, NULL, 'chart_artist_name_master_unverified'
    FROM ids WHERE chart_master_name IS NOT NULL
    UNION ALL
    SELECT ids.*, 5, 0, NULL, NULL,
        CASE WHEN observed_key = '' THEN 'empty_name' WHEN names IS NULL THEN 'no_master_match' ELSE 'ambiguous' END
    FROM ids LEFT JOIN roster_keys ON match_key = observed_key
)
SELECT platform, external_id AS external_artist_id, observed_artist_name AS observed_name, first_seen, last_seen,
    suggested_name, source_file, reason
FROM options
QUALIFY row_number() OVER (PARTITION BY platform, external_id ORDER BY step, row_id DESC) = 1
