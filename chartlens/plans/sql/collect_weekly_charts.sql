-- uses: response_items, usable_artist_ids
SELECT coalesce(try_strptime(payload ->> 'date', '%Y/%m/%d')::DATE, run_date) AS snapshot_date,
    request_key AS chart_id, position AS list_position,
    try_cast(regexp_extract(item ->> 'rank', '^\d+$') AS INT) AS chart_rank,
    try_strptime(
        list_filter(string_split(payload ->> 'prevHosoDate', '/'), lambda part: regexp_full_match(part, '\d{8}'))[1],
        '%Y%m%d'
    )::DATE AS previous_date,
    nullif(trim(item ->> 'songId'), '') AS spaceshower_song_id,
    nullif(item ->> 'songTitle', '') AS track_name,
    nullif(trim(item ->> 'artistId'), '') AS spaceshower_artist_id,
    nullif(item ->> 'artistName', '') AS artist_name_local,
    x.artist_name_en AS artist_name_master, x.match_status, x.agency
FROM response_items
LEFT JOIN usable_artist_ids x ON x.platform = 'spaceshower' AND x.external_artist_id = trim(item ->> 'artistId')
WHERE feed = 'weekly_issue'
QUALIFY file_id = max(file_id) OVER (PARTITION BY chart_id, snapshot_date)
