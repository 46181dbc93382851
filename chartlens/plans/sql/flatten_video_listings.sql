-- uses: listed_videos
SELECT snapshot_date, youtube_channel_id, feed, listed_at AS position, video_id,
    nullif(item ->> '$.snippet.title', '') AS listed_title,
    try_cast(
        if(feed = 'channel_top', item ->> '$.snippet.publishedAt', item ->> '$.contentDetails.videoPublishedAt')[1:10]
        AS DATE
    ) AS listed_date
FROM listed_videos
