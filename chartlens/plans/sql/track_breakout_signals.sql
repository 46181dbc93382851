-- uses: scoring_places, resolve_chart_tracks
SELECT as_of, track_id,
    coalesce(sum(points) FILTER (platform = 'spaceshower' OR age <= 2), 0)::BIGINT AS chart_recent,
    coalesce(sum(points) FILTER (platform = 'spaceshower' OR age >= 3), 0)::BIGINT AS chart_prev,
    chart_recent - chart_prev AS chart_delta,
    count(*) FILTER (is_new AND age <= 2) AS is_new_hits,
    coalesce(sum(rank_variation) FILTER (rank_variation > 0 AND age <= 2), 0)::BIGINT AS rank_up,
    20 * is_new_hits + least(rank_up, 50) AS bonus
FROM scoring_places JOIN resolve_chart_tracks USING (artist_name_master, track_name)
WHERE platform = 'spaceshower' OR age <= 5
GROUP BY as_of, track_id
