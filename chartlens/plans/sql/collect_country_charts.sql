-- uses: response_items
SELECT run_date AS snapshot_date, request_key AS chart_id, locale AS country, position AS chart_rank,
    nullif(item ->> 'id', '') AS apple_track_id,
    nullif(item ->> 'name', '') AS track_name,
    nullif(item ->> 'artistId', '') AS apple_artist_id,
    nullif(item ->> 'artistName', '') AS artist_name_local,
    try_cast(regexp_extract(item ->> 'releaseDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date,
    replace(replace(nullif(item ->> 'artworkUrl100', ''), '100x100bb', '300x300bb'), '/100x100', '/300x300')
        AS artwork_url,
    coalesce(list_contains(item ->> '$.genres[*].genreId', '51'), false) AS in_genre,
    a.artist_name_en AS artist_name_master, a.agency, a.sub_agency
FROM response_items
LEFT JOIN (FROM artists QUALIFY row_id = max(row_id) OVER (PARTITION BY apple_artist_id)) a
    ON a.apple_artist_id = nullif(item ->> 'artistId', '')
WHERE feed = 'country_chart' AND is_last_of_locale
