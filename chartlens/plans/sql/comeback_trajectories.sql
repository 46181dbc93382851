-- uses: unified_chart_entries, resolve_chart_tracks
WITH weeks AS (
    SELECT track_id, artist_name_en, t.track_name, release_date, ((snapshot_date - release_date) // 7 + 1)::INT AS week,
        count(DISTINCT snapshot_date) AS days_charted, coalesce(sum(points), 0)::BIGINT AS chart_points
    FROM unified_chart_entries
    JOIN resolve_chart_tracks USING (artist_name_master, track_name)
    JOIN tracks t USING (track_id)
    WHERE snapshot_date >= release_date AND (platform != 'apple' OR country IN ('jp', 'kr'))
    GROUP BY ALL
)
SELECT *, chart_points / nullif(max(chart_points) OVER (PARTITION BY track_id), 0) AS share_of_best_week FROM weeks
