-- uses: listed_videos, judged_videos
SELECT snapshot_date, youtube_channel_id,
    row_number() OVER (PARTITION BY snapshot_date, youtube_channel_id ORDER BY round(velocity, 6) DESC, listed_at)::INT
        AS list_rank,
    video_id, listed_at AS upload_position, velocity
FROM listed_videos JOIN judged_videos USING (snapshot_date, video_id)
WHERE feed = 'channel_uploads' AND listed_at <= 50 AND origin = 'landed' AND eligible
QUALIFY list_rank <= 10
