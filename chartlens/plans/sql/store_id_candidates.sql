-- uses: current_artists, judged_responses
WITH searches AS (
    SELECT request_key, locale,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'ERROR: HTTP ' || coalesce(http_status::VARCHAR, '?')
            WHEN payload IS NULL THEN 'ERROR: JSONパース失敗'
            WHEN len(json_extract(payload, '$.results[*]')) = 0 THEN '(該当なし)'
            ELSE array_to_string(list_transform(
                json_extract(payload, '$.results[*]')[1:3],
                lambda hit: concat_ws(' | ', coalesce(hit ->> 'artistName', '?'), coalesce(hit ->> 'artistId', '?'),
                    coalesce(hit ->> 'primaryGenreName', '?'))
            ), ' / ')
        END AS outcome
    FROM judged_responses
    WHERE feed = 'artist_search'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY request_key, locale)
)
SELECT artist_name_en, source_file, agency, jp.outcome AS jp_store_candidates, kr.outcome AS kr_store_candidates
FROM current_artists
LEFT JOIN searches jp ON jp.request_key = artist_name_en AND jp.locale = 'jp'
LEFT JOIN searches kr ON kr.request_key = artist_name_en AND kr.locale = 'kr'
WHERE apple_artist_id IS NULL AND NOT starts_with(artist_name_en, '(')
