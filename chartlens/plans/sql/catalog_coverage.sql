-- uses: newest_videos
SELECT 'tracks' AS metric, unnest(['all', 'with_video', 'with_artwork']) AS label,
    unnest([count(*), count(youtube_video_id), count(artwork_url)]) AS total
FROM tracks
UNION ALL
SELECT 'platform', platform, count(DISTINCT track_id)
FROM (SELECT track_id, unnest(platforms) AS platform FROM tracks)
WHERE platform != ''
GROUP BY platform
UNION ALL
SELECT 'selection', selection, count(DISTINCT video_id) FROM newest_videos GROUP BY selection
