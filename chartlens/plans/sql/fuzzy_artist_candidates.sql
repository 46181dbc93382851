WITH unmatched AS (
    SELECT platform, external_artist_id, observed_name,
        regexp_replace(lower(coalesce(observed_name, '')), '[^a-z0-9]', '', 'g') AS observed_key
    FROM artist_crosswalk
    WHERE match_status = 'unmatched' AND length(observed_key) >= 4
), names AS (
    SELECT DISTINCT artist_name_en,
        regexp_replace(lower(coalesce(artist_name_en, '')), '[^a-z0-9]', '', 'g') AS roster_key
    FROM artists
    WHERE length(roster_key) >= 4
), compared AS (
    SELECT *, levenshtein(observed_key, roster_key)::INT AS distance FROM unmatched CROSS JOIN names
)
SELECT platform, external_artist_id,

    row_number() OVER (PARTITION BY platform, external_artist_id ORDER BY distance, artist_name_en)::INT
        AS candidate_rank,
    observed_name, artist_name_en, distance
FROM compared
WHERE distance <= 2
QUALIFY candidate_rank <= 3
