-- uses: current_entries
WITH counted AS (
    SELECT platform, snapshot_date, chart_id, coalesce(agency, '(未登録)') AS agency, count(*) AS charted_tracks
    FROM current_entries
    WHERE platform != 'apple'
    GROUP BY ALL
)
SELECT *, (sum(charted_tracks) OVER (PARTITION BY platform, snapshot_date, chart_id))::BIGINT AS chart_size,
    round_even(1000 * charted_tracks / chart_size, 0) / 10 AS share_pct
FROM counted
