-- uses: csv_records
WITH history AS (
    SELECT snapshot_date, video_id, selection, artist_name, list_rank, title, published_at, view_count, like_count,
        comment_count, thumbnail_url, duration_sec, category_id
    FROM video_daily
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, video_id, selection ORDER BY row_id DESC) = 1
), loaded AS (
    SELECT
        dates['snapshot_date'] AS snapshot_date,
        texts['video_id'] AS video_id,
        texts['selection'] AS selection,
        texts['artist_name'] AS artist_name,
        try_cast(integers['list_rank'] AS INT) AS list_rank,
        texts['title'] AS title,
        dates['published_at'] AS published_at,
        integers['view_count'] AS view_count,
        integers['like_count'] AS like_count,
        integers['comment_count'] AS comment_count,
        if(
            map_contains(texts, 'thumbnail_url'),
            texts['thumbnail_url'],
            'https://img.video.example/vi/' || video_id || '/mqdefault.jpg'
        ) AS thumbnail_url,
        try_cast(integers['duration_sec'] AS INT) AS duration_sec,
        texts['category_id'] AS category_id
    FROM csv_records
    WHERE feed = 'csv_video_daily' AND is_dated
        AND snapshot_date IS NOT NULL AND video_id IS NOT NULL AND selection IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, video_id, selection ORDER BY arrival DESC) = 1
)
SELECT *, 'kept' AS outcome FROM history ANTI JOIN loaded USING (snapshot_date, video_id, selection)
UNION ALL
SELECT *, 'updated' FROM loaded SEMI JOIN history USING (snapshot_date, video_id, selection)
UNION ALL
SELECT *, 'inserted' FROM loaded ANTI JOIN history USING (snapshot_date, video_id, selection)
