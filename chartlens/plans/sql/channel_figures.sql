-- uses: response_items
SELECT run_date AS snapshot_date, item ->> 'id' AS youtube_channel_id,
    nullif(item ->> '$.snippet.title', '') AS channel_title,
    try_cast(regexp_extract(item ->> '$.statistics.subscriberCount', '^\d+$') AS BIGINT) AS subscribers,
    try_cast(regexp_extract(item ->> '$.statistics.viewCount', '^\d+$') AS BIGINT) AS total_views,
    try_cast(regexp_extract(item ->> '$.statistics.videoCount', '^\d+$') AS BIGINT) AS video_count,
    nullif(item ->> '$.snippet.thumbnails.default.url', '') AS thumbnail_url
FROM response_items
WHERE feed = 'channel_stats' AND youtube_channel_id != ''
QUALIFY row_number() OVER (PARTITION BY run_date, youtube_channel_id ORDER BY file_id DESC, position DESC) = 1
