-- uses: current_artists, listed_videos, current_entries
WITH real_artists AS (
    SELECT artist_name_en, agency, youtube_channel_id FROM current_artists WHERE NOT starts_with(artist_name_en, '(')
), recent AS (
    SELECT * FROM current_entries QUALIFY dense_rank() OVER (PARTITION BY platform ORDER BY snapshot_date DESC) <= 3
)
SELECT artist_name_en, agency, nullif(item ->> '$.snippet.title', '') AS track_name,
    try_cast((item ->> '$.snippet.publishedAt')[1:10] AS DATE) AS release_date,
    video_id AS youtube_video_id, 'youtube_top10' AS selection_reason
FROM real_artists JOIN listed_videos USING (youtube_channel_id)
WHERE feed = 'channel_top' AND is_last AND listed_at <= 10
UNION ALL
SELECT DISTINCT a.artist_name_en, a.agency, track_name, NULL, NULL, platform || '_chart'
FROM real_artists a JOIN recent ON artist_name_master = a.artist_name_en
WHERE track_name IS NOT NULL
