-- uses: current_snapshots, index_lists
SELECT snapshot_date,
    CASE grouping(agency, sub_agency) WHEN 0 THEN 'label' WHEN 1 THEN 'agency' ELSE 'total' END AS grain,
    agency, sub_agency, count(*) AS artists, sum(youtube_subscribers)::BIGINT AS youtube_subscribers,
    sum(youtube_total_views)::BIGINT AS youtube_total_views
FROM current_snapshots ASOF LEFT JOIN index_lists ON snapshot_date >= as_of
WHERE agency IS DISTINCT FROM 'OTHER' OR list_contains(members, artist_name)
GROUP BY snapshot_date, ROLLUP (agency, sub_agency)
