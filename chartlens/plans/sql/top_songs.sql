-- uses: track_chart_points, counters_in_force, active_tracks
WITH candidates AS (
    SELECT as_of, track_id FROM track_chart_points
    UNION
    SELECT snapshot_date, track_id FROM (SELECT DISTINCT snapshot_date FROM apple_chart) CROSS JOIN active_tracks
), signals AS (
    SELECT as_of, track_id, coalesce(chart_points, 0) AS points, coalesce(platforms, []) AS sources,
        CASE WHEN video_id IS NOT NULL THEN coalesce(view_count, 0) END AS youtube_views,
        CASE WHEN view_count > 0 THEN ln(1 + view_count) END AS reach
    FROM candidates
    LEFT JOIN track_chart_points USING (as_of, track_id)
    LEFT JOIN counters_in_force USING (as_of, track_id)
), scored AS (
    SELECT *,
        coalesce((points - min(points) OVER day) / nullif(max(points) OVER day - min(points) OVER day, 0), 0)
            AS chart_norm,
        CASE WHEN count(reach) OVER day > 0
            THEN coalesce((reach - min(reach) OVER day) / nullif(max(reach) OVER day - min(reach) OVER day, 0), 0)
        END AS youtube_norm,
        round_even(coalesce(0.7 * chart_norm + 0.3 * youtube_norm, chart_norm), 6) AS score
    FROM signals
    WINDOW day AS (PARTITION BY as_of)
)
SELECT as_of,
    row_number() OVER (
        PARTITION BY as_of
        ORDER BY score DESC, points DESC, artist_name_en NULLS FIRST, track_name NULLS FIRST, track_id
    )::INT AS song_rank,
    track_id, artist_name_en, track_name, agency, score, points AS chart_points, chart_norm, youtube_views,
    youtube_norm, sources AS platforms
FROM scored LEFT JOIN active_tracks USING (track_id)
WHERE points > 0 OR youtube_norm > 0
QUALIFY song_rank <= 20
