-- uses: response_items
WITH videos AS (
    SELECT *, trim(item ->> '$.contentDetails.duration') AS duration FROM response_items WHERE feed = 'video_details'
)
SELECT run_date AS snapshot_date, item ->> 'id' AS video_id,
    nullif(item ->> '$.snippet.title', '') AS title,
    nullif(item ->> '$.snippet.categoryId', '') AS category_id,
    try_cast((item ->> '$.snippet.publishedAt')[1:10] AS DATE) AS published_at,
    try_cast(regexp_extract(item ->> '$.statistics.viewCount', '^\d+$') AS BIGINT) AS view_count,
    try_cast(regexp_extract(item ->> '$.statistics.likeCount', '^\d+$') AS BIGINT) AS like_count,
    try_cast(regexp_extract(item ->> '$.statistics.commentCount', '^\d+$') AS BIGINT) AS comment_count,
    coalesce(
        nullif(item ->> '$.snippet.thumbnails.medium.url', ''), nullif(item ->> '$.snippet.thumbnails.default.url', '')
    ) AS thumbnail_url,
    CASE WHEN regexp_full_match(duration, 'PT(\d+H)?(\d+M)?(\d+S)?') THEN
        ('0' || regexp_extract(duration, '(\d+)H', 1))::INT * 3600
        + ('0' || regexp_extract(duration, '(\d+)M', 1))::INT * 60
        + ('0' || regexp_extract(duration, '(\d+)S', 1))::INT
    END AS duration_sec
FROM videos
WHERE video_id != ''
QUALIFY row_number() OVER (PARTITION BY run_date, video_id ORDER BY file_id DESC, position DESC) = 1
