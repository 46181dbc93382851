-- uses: current_entries, roster_keys
WITH spellings AS (
    SELECT artist_name_local AS observed_name, count(*) AS chart_rows,
        regexp_replace(lower(coalesce(artist_name_local, '')), '[^a-z0-9]', '', 'g') AS match_key
    FROM current_entries
    WHERE artist_name_local IS NOT NULL
    GROUP BY artist_name_local
)
SELECT spellings.*, coalesce(names, []) AS candidates,
    CASE
        WHEN match_key = '' THEN 'empty_name'
        WHEN names IS NULL THEN 'no_master_match'
        WHEN len(names) = 1 THEN 'exact_name'
        ELSE 'ambiguous'
    END AS reason,
    CASE WHEN len(names) = 1 THEN names[1] END AS artist_name_en
FROM spellings LEFT JOIN roster_keys USING (match_key)
