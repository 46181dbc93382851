-- uses: track_breakout_signals, counters_in_force, active_tracks
WITH signals AS (
    SELECT *, chart_delta + bonus AS heat,
        CASE WHEN video_id IS NOT NULL
            THEN ln(1 + greatest(like_count, 0) + 2 * greatest(comment_count, 0))
                + 0.1 * ln(1 + greatest(view_count, 1))
        END AS buzz
    FROM track_breakout_signals LEFT JOIN counters_in_force USING (as_of, track_id)
), scored AS (
    SELECT *,
        coalesce((heat - min(heat) OVER day) / nullif(max(heat) OVER day - min(heat) OVER day, 0), 0) AS chart_norm,
        coalesce((buzz - min(buzz) OVER day) / nullif(max(buzz) OVER day - min(buzz) OVER day, 0), 0) AS youtube_norm,
        round_even(if(count(buzz) OVER day > 0, 0.7 * chart_norm + 0.3 * youtube_norm, chart_norm), 6) AS score
    FROM signals
    WINDOW day AS (PARTITION BY as_of)
)
SELECT as_of,
    row_number() OVER (
        PARTITION BY as_of
        ORDER BY score DESC, chart_delta DESC, artist_name_en NULLS FIRST, track_name NULLS FIRST, track_id
    )::INT AS song_rank,
    track_id, artist_name_en, track_name, agency, score, chart_delta, chart_recent, chart_prev, is_new_hits, chart_norm,
    youtube_norm
FROM scored LEFT JOIN active_tracks USING (track_id)
WHERE chart_recent != 0 OR youtube_norm != 0
QUALIFY song_rank <= 20
