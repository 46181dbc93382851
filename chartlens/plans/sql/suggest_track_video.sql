-- uses: scored_videos
SELECT track_id, video_id, score
FROM (SELECT *, regexp_replace(lower(coalesce(track_name, '')), '[^a-z0-9]', '', 'g') AS track_key FROM tracks)
LEFT JOIN scored_videos ON artist_name = artist_name_en AND length(track_key) >= 3 AND contains(title_key, track_key)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY score DESC, video_id DESC) = 1
