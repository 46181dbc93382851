-- uses: current_videos, active_tracks
WITH owned AS (
    SELECT *, coalesce(
        (SELECT max_by(track_id, master_place) FROM active_tracks WHERE youtube_video_id = v.video_id),
        (
            SELECT min_by(track_id, master_place) FROM active_tracks
            WHERE artist_name_en = v.artist_name AND track_key != ''
                AND contains(regexp_replace(lower(coalesce(v.title, '')), '[^a-z0-9]', '', 'g'), track_key)
        )
    ) AS track_id
    FROM current_videos v
)
SELECT snapshot_date, track_id, video_id, view_count, like_count, comment_count
FROM owned
WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, track_id ORDER BY coalesce(view_count, 0) DESC, video_id, row_id DESC
) = 1
