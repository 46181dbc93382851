-- uses: csv_records
WITH history AS (
    SELECT snapshot_date, agency, artist_name, sub_agency, youtube_subscribers, youtube_total_views,
        youtube_video_count, youtube_channel_thumbnail, wikipedia_pv_ja, wikipedia_pv_en
    FROM artist_daily
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, agency, artist_name ORDER BY row_id DESC) = 1
), loaded AS (
    SELECT
        dates['snapshot_date'] AS snapshot_date,
        texts['agency'] AS agency,
        texts['artist_name'] AS artist_name,
        texts['sub_agency'] AS sub_agency,
        integers['youtube_subscribers'] AS youtube_subscribers,
        integers['youtube_total_views'] AS youtube_total_views,
        integers['youtube_video_count'] AS youtube_video_count,
        texts['youtube_channel_thumbnail'] AS youtube_channel_thumbnail,
        integers['wikipedia_pv_ja'] AS wikipedia_pv_ja,
        integers['wikipedia_pv_en'] AS wikipedia_pv_en
    FROM csv_records
    WHERE feed = 'csv_artist_daily' AND is_dated
        AND snapshot_date IS NOT NULL AND agency IS NOT NULL AND artist_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, agency, artist_name ORDER BY arrival DESC) = 1
)
SELECT *, 'kept' AS outcome FROM history ANTI JOIN loaded USING (snapshot_date, agency, artist_name)
UNION ALL
SELECT *, 'updated' FROM loaded SEMI JOIN history USING (snapshot_date, agency, artist_name)
UNION ALL
SELECT *, 'inserted' FROM loaded ANTI JOIN history USING (snapshot_date, agency, artist_name)
