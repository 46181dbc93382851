-- uses: newest_videos
SELECT artist_name, video_id, regexp_replace(lower(coalesce(title, '')), '[^a-z0-9]', '', 'g') AS title_key,
    coalesce(view_count, 0) + if(regexp_matches(title, 'M/V|MV|Official'), 1000000000000, 0) - list_rank
        - 1000000 * CASE selection WHEN 'hot_mv' THEN 0 WHEN 'top_views' THEN 1 WHEN 'recent' THEN 2 ELSE 3 END AS score
FROM newest_videos
