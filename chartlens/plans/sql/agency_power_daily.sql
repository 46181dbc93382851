-- uses: current_snapshots
SELECT snapshot_date, agency, count(*) AS artist_count, sum(youtube_subscribers)::BIGINT AS youtube_subscribers,
    sum(youtube_total_views)::BIGINT AS youtube_total_views,
    (coalesce(sum(wikipedia_pv_ja), 0) + coalesce(sum(wikipedia_pv_en), 0))::BIGINT AS wikipedia_pv
FROM current_snapshots
GROUP BY snapshot_date, agency
