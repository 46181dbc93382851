-- uses: csv_records
SELECT try_cast(request_key[5:14] AS DATE) AS snapshot_date, request_key[1:3] AS rank_type,
    try_cast(integers['song_rank'] AS INT) AS song_rank, texts['track_id'] AS track_id,
    texts['artist_name_en'] AS artist_name_en, texts['track_name'] AS track_name, texts['agency'] AS agency,
    decimals['score'] AS score, decimals['chart_points'] AS chart_points, decimals['chart_delta'] AS chart_delta,
    integers['youtube_views'] AS youtube_views, texts['platforms'] AS platforms
FROM csv_records
WHERE feed = 'csv_song_ranking' AND regexp_full_match(request_key, '(top|hot)_\d{4}-\d\d-\d\d\.csv')
    AND snapshot_date IS NOT NULL AND song_rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_key, song_rank ORDER BY arrival DESC) = 1
