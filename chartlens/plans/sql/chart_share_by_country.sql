-- uses: current_store_rows
WITH counted AS (
    SELECT snapshot_date, chart_id, country, coalesce(agency, if(in_genre, '(未登録K-pop)', NULL)) AS agency,
        count(*) AS charted_tracks
    FROM current_store_rows
    GROUP BY ALL
)
SELECT *, (sum(charted_tracks) OVER (PARTITION BY snapshot_date, chart_id, country))::BIGINT AS chart_size,
    round_even(1000 * charted_tracks / chart_size, 0) / 10 AS share_pct
FROM counted
QUALIFY agency IS NOT NULL
