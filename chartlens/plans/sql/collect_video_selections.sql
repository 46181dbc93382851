-- uses: current_artists, listed_videos, hot_videos_per_channel, flatten_video_details
WITH lists AS (
    SELECT snapshot_date, youtube_channel_id, if(feed = 'channel_top', 'top_views', 'recent') AS selection,
        listed_at AS list_rank, video_id
    FROM listed_videos
    WHERE listed_at <= 10
    UNION ALL
    SELECT snapshot_date, youtube_channel_id, 'hot_mv', list_rank, video_id FROM hot_videos_per_channel
)
SELECT snapshot_date, artist_name_en AS artist_name, selection, list_rank, agency, youtube_channel_id, video_id, title,
    published_at, view_count, like_count, comment_count, duration_sec
FROM lists
JOIN current_artists USING (youtube_channel_id)
LEFT JOIN flatten_video_details USING (snapshot_date, video_id)
WHERE NOT starts_with(artist_name_en, '(')
