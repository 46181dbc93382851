-- uses: agency_leaderboard, artist_leaderboard, top_songs, hot_songs, trending_videos, most_viewed_videos
WITH entries (section, list_position, entry_id, agency, measure) AS (
    SELECT 'agencies', agency_rank, agency, agency, subscribers::DOUBLE FROM agency_leaderboard
    UNION ALL SELECT 'artists', overall_rank, artist_name, agency, youtube_subscribers FROM artist_leaderboard
    UNION ALL SELECT 'top_songs', song_rank, track_id, agency, score FROM top_songs
        WHERE as_of = (SELECT max(snapshot_date) FROM apple_chart)
    UNION ALL SELECT 'hot_songs', song_rank, track_id, agency, score FROM hot_songs
        WHERE as_of = (SELECT max(snapshot_date) FROM apple_chart)
    UNION ALL SELECT 'youtube_hot', video_rank, video_id, agency, hot_score FROM trending_videos
    UNION ALL SELECT 'youtube_videos', video_rank, video_id, agency, view_count FROM most_viewed_videos
)
SELECT section, list_position,
    coalesce(
        (SELECT max(snapshot_date) FROM artist_daily),
        (SELECT max(snapshot_date) FROM apple_chart),
        (SELECT max(snapshot_date) FROM video_daily)
    ) AS report_date,
    entry_id, coalesce(agency, 'OTHER') AS agency, measure
FROM entries
