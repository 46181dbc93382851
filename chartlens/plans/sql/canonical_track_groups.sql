WITH titled AS (
    SELECT *, coalesce(track_name, observed_track_name) AS title,
        regexp_replace(lower(coalesce(artist_name_en, '')), '[^a-z0-9]', '', 'g') AS artist_key,
        regexp_replace(lower(coalesce(title, '')), '[^a-z0-9]', '', 'g') AS title_key
    FROM track_crosswalk
    WHERE match_status IN ('confirmed', 'candidate') AND artist_name_en IS NOT NULL AND title IS NOT NULL
)
SELECT 'trk_' || sha1(artist_key || '|' || title_key)[1:12] AS track_id,
    last(artist_name_en ORDER BY platform, external_track_id) AS artist_name_en,
    first(title ORDER BY length(title) DESC, title) AS track_name,
    list_sort(list(DISTINCT platform)) AS platforms, count(*) AS external_ids,
    min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM titled
GROUP BY track_id
