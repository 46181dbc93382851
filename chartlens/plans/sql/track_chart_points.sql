-- uses: scoring_places, resolve_chart_tracks
SELECT as_of, track_id, sum(points)::BIGINT AS chart_points, list_sort(list(DISTINCT source)) AS platforms
FROM scoring_places JOIN resolve_chart_tracks USING (artist_name_master, track_name)
GROUP BY as_of, track_id
