-- uses: current_artists, judged_responses
WITH searches AS (
    SELECT request_key,
        CASE
            WHEN payload IS NULL THEN concat('ERROR: ', coalesce(http_status::VARCHAR, '?'), ' ', body[1:200])
            ELSE coalesce(array_to_string(list_transform(
                json_extract(payload, '$.items[*]')[1:3],
                lambda hit: coalesce(hit ->> '$.snippet.channelTitle', '?') || ' | '
                    || coalesce(hit ->> '$.snippet.channelId', '?')
            ), ' / '), '')
        END AS youtube_candidates
    FROM judged_responses
    WHERE feed = 'channel_search'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY request_key)
)
SELECT artist_name_en, source_file, agency, youtube_candidates
FROM current_artists LEFT JOIN searches ON request_key = artist_name_en
WHERE youtube_channel_id IS NULL AND NOT starts_with(artist_name_en, '(')
