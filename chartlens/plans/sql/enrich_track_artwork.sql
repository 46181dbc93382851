-- uses: current_entries
WITH newest AS (
    SELECT * FROM current_entries QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY platform)
), images AS (
    SELECT regexp_replace(lower(coalesce(artist_name_master, '')), '[^a-z0-9]', '', 'g') AS artist_key,
        regexp_replace(lower(coalesce(track_name, '')), '[^a-z0-9]', '', 'g') AS track_key,
        replace(replace(coalesce(
            last(artwork_url ORDER BY chart_id, chart_rank) FILTER (country = 'jp'),
            first(artwork_url ORDER BY country, chart_id, chart_rank) FILTER (platform = 'apple')
        ), '100x100bb', '300x300bb'), '/100x100', '/300x300') AS cover,
        last(artwork_url ORDER BY chart_id, chart_rank NULLS FIRST) FILTER (platform = 'line') AS album
    FROM newest
    WHERE artist_name_master IS NOT NULL AND track_name IS NOT NULL AND artwork_url IS NOT NULL
    GROUP BY 1, 2
)
SELECT track_id, coalesce(cover, t.artwork_url, album) AS artwork_url,
    CASE
        WHEN cover IS NOT NULL THEN 'apple'
        WHEN t.artwork_url IS NOT NULL THEN 'stored'
        WHEN album IS NOT NULL THEN 'line'
    END AS artwork_source,
    coalesce(cover, t.artwork_url, album) IS DISTINCT FROM t.artwork_url AS changed
FROM tracks t
LEFT JOIN images ON artist_key = regexp_replace(lower(coalesce(artist_name_en, '')), '[^a-z0-9]', '', 'g')
    AND track_key = regexp_replace(lower(coalesce(track_name, '')), '[^a-z0-9]', '', 'g')
