-- uses: newest_videos
WITH best AS (
    SELECT video_id, title, artist_name, coalesce(agency, 'OTHER') AS agency, selection, published_at,
        coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
        coalesce(comment_count, 0) AS comment_count
    FROM newest_videos v
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY coalesce(v.view_count, 0) DESC, row_id) = 1
)
SELECT row_number() OVER (ORDER BY view_count DESC, video_id)::INT AS video_rank, * FROM best QUALIFY video_rank <= 200
