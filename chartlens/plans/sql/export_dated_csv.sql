-- uses: current_videos
SELECT snapshot_date, nullif(video_id, '') AS video_id, nullif(selection, '') AS selection,
    nullif(agency, '') AS agency, nullif(sub_agency, '') AS sub_agency, nullif(artist_name, '') AS artist_name,
    nullif(youtube_channel_id, '') AS youtube_channel_id, list_rank, nullif(title, '') AS title, nullif(url, '') AS url,
    published_at, view_count, like_count, comment_count, nullif(thumbnail_url, '') AS thumbnail_url, duration_sec,
    nullif(category_id, '') AS category_id
FROM current_videos
