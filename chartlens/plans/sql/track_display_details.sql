-- uses: active_tracks, roster_images
WITH thumbnails AS (
    SELECT video_id AS youtube_video_id, max_by(thumbnail_url, row_id) AS seen
    FROM video_daily
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM video_daily) AND thumbnail_url IS NOT NULL
    GROUP BY video_id
)
SELECT track_id, artist_name_en, track_name, agency, artwork_url, logo_url AS agency_logo_url, artist_image_url,
    'https://video.example/watch?v=' || youtube_video_id AS watch_url,
    coalesce(seen, 'https://img.video.example/vi/' || youtube_video_id || '/default.jpg') AS thumbnail_url
FROM active_tracks
LEFT JOIN agencies USING (agency)
LEFT JOIN roster_images USING (artist_name_en)
LEFT JOIN thumbnails USING (youtube_video_id)
