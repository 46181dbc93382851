-- uses: csv_records
WITH history AS (
    SELECT snapshot_date, chart_id, chart_rank, country, track_name, artist_name_local, apple_artist_id,
        apple_track_id, release_date, artwork_url, in_genre, agency, artist_name_master
    FROM apple_chart
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, chart_id, chart_rank ORDER BY row_id DESC) = 1
), loaded AS (
    SELECT
        dates['snapshot_date'] AS snapshot_date,
        texts['chart_id'] AS chart_id,
        try_cast(integers['chart_rank'] AS INT) AS chart_rank,
        texts['country'] AS country,
        texts['track_name'] AS track_name,
        texts['artist_name_local'] AS artist_name_local,
        texts['apple_artist_id'] AS apple_artist_id,
        texts['apple_track_id'] AS apple_track_id,
        dates['release_date'] AS release_date,
        texts['artwork_url'] AS artwork_url,
        coalesce(lower(texts['in_genre']) IN ('1', 'true', 'yes'), false) AS in_genre,
        texts['agency'] AS agency,
        texts['artist_name_master'] AS artist_name_master
    FROM csv_records
    WHERE feed = 'csv_apple_chart' AND is_dated
        AND snapshot_date IS NOT NULL AND chart_id IS NOT NULL AND chart_rank IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, chart_id, chart_rank ORDER BY arrival DESC) = 1
)
SELECT *, 'kept' AS outcome FROM history ANTI JOIN loaded USING (snapshot_date, chart_id, chart_rank)
UNION ALL
SELECT *, 'updated' FROM loaded SEMI JOIN history USING (snapshot_date, chart_id, chart_rank)
UNION ALL
SELECT *, 'inserted' FROM loaded ANTI JOIN history USING (snapshot_date, chart_id, chart_rank)
