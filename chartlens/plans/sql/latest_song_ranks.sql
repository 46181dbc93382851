-- uses: load_song_rank_fact
SELECT snapshot_date, rank_type, song_rank, track_id, artist_name_en, track_name, coalesce(agency, 'OTHER') AS agency,
    coalesce(score, 0) AS score, coalesce(chart_points, chart_delta, 0) AS points,
    coalesce(youtube_views, 0) AS youtube_views
FROM load_song_rank_fact
QUALIFY snapshot_date = max(snapshot_date) OVER ()
