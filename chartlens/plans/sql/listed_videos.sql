-- uses: response_items
SELECT run_date AS snapshot_date, request_key AS youtube_channel_id, feed, is_last, item,
    CASE feed WHEN 'channel_top' THEN item ->> '$.id.videoId' ELSE item ->> '$.contentDetails.videoId' END AS video_id,
    row_number() OVER (PARTITION BY file_id ORDER BY position)::INT AS listed_at
FROM response_items
WHERE feed IN ('channel_uploads', 'channel_top') AND is_last_of_run AND video_id != ''
