-- uses: csv_records
WITH history AS (
    SELECT snapshot_date, chart_id, chart_rank, line_track_id, chart_date, rank_variation, is_new, track_name,
        line_artist_id, score, listened_count, like_count, artist_image_url, artist_name_master
    FROM line_chart
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, chart_id, chart_rank, line_track_id ORDER BY row_id DESC) = 1
), loaded AS (
    SELECT
        dates['snapshot_date'] AS snapshot_date,
        texts['chart_id'] AS chart_id,
        try_cast(integers['chart_rank'] AS INT) AS chart_rank,
        texts['line_track_id'] AS line_track_id,
        dates['chart_date'] AS chart_date,
        try_cast(integers['rank_variation'] AS INT) AS rank_variation,
        coalesce(lower(texts['is_new']) IN ('1', 'true', 'yes'), false) AS is_new,
        texts['track_name'] AS track_name,
        texts['line_artist_id'] AS line_artist_id,
        decimals['score'] AS score,
        integers['listened_count'] AS listened_count,
        integers['like_count'] AS like_count,
        texts['artist_image_url'] AS artist_image_url,
        texts['artist_name_master'] AS artist_name_master
    FROM csv_records
    WHERE feed = 'csv_line_chart' AND is_dated
        AND snapshot_date IS NOT NULL AND chart_id IS NOT NULL AND chart_rank IS NOT NULL AND line_track_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, chart_id, chart_rank, line_track_id ORDER BY arrival DESC
    ) = 1
)
SELECT *, 'kept' AS outcome FROM history ANTI JOIN loaded USING (snapshot_date, chart_id, chart_rank, line_track_id)
UNION ALL
SELECT *, 'updated' FROM loaded SEMI JOIN history USING (snapshot_date, chart_id, chart_rank, line_track_id)
UNION ALL
SELECT *, 'inserted' FROM loaded ANTI JOIN history USING (snapshot_date, chart_id, chart_rank, line_track_id)
