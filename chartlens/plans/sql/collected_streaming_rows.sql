-- uses: response_items, usable_artist_ids
SELECT run_date AS snapshot_date, request_key AS chart_id, position AS list_position,
    coalesce(
        try_strptime(replace(payload ->> '$.response.result.chart.chartDate', '/', '.'), '%Y.%m.%d')::DATE, run_date
    ) AS chart_date,
    try_cast(item ->> '$.rank.currentRank' AS INT) AS chart_rank,
    try_cast(item ->> '$.rank.rankVariation' AS INT) AS rank_variation,
    coalesce((item ->> '$.rank.isNew') = 'true', false) AS is_new,
    nullif(trim(item ->> 'trackId'), '') AS line_track_id,
    nullif(item ->> 'trackTitle', '') AS track_name,
    try_cast(item ->> 'listenedCount' AS BIGINT) AS listened_count,
    nullif(trim(item ->> '$.artists[0].artistId'), '') AS line_artist_id,
    nullif(item ->> '$.artists[0].artistName', '') AS artist_name_local,
    x.artist_name_en AS artist_name_master, x.match_status, x.agency, x.sub_agency,
    nullif(item ->> '$.artists[0].imageUrl', '') AS artist_image_url,
    nullif(item ->> '$.album.imageUrl', '') AS album_image_url
FROM response_items
LEFT JOIN usable_artist_ids x ON x.platform = 'line' AND x.external_artist_id = trim(item ->> '$.artists[0].artistId')
WHERE feed = 'daily_chart' AND is_last_of_run
