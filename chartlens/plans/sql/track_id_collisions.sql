-- uses: charted_titles
SELECT hashed_id AS track_id, min(artist_name_master) AS artist_name,
    list_sort(list(DISTINCT regexp_replace(lower(track_name), '[^\pL\p{Nd}]', '', 'g'))) AS wide_keys,
    sum(chart_rows)::BIGINT AS chart_rows
FROM charted_titles
GROUP BY hashed_id
HAVING len(wide_keys) > 1
