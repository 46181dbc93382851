-- uses: artist_days
SELECT artist_name, snapshot_date, youtube_subscribers // 1000000 * 1000000 AS milestone,
    youtube_subscribers AS subscribers,
    max(youtube_subscribers) OVER (
        PARTITION BY artist_name ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_best
FROM artist_days
QUALIFY milestone > 0 AND milestone > previous_best // 1000000 * 1000000
