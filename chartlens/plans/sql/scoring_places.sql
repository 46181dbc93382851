-- Every chart place once for each day that it counts towards.
-- uses: unified_chart_entries
SELECT as_of, as_of - snapshot_date AS age, concat_ws('_', platform, country) AS source,
    e.* REPLACE (coalesce(points, 0) AS points)
FROM unified_chart_entries e
JOIN (SELECT DISTINCT snapshot_date AS as_of FROM apple_chart) ON snapshot_date <= as_of
WHERE platform = 'spaceshower' OR (age <= 6 AND source IN ('apple_jp', 'apple_kr', 'line'))
QUALIFY platform != 'spaceshower'
    OR dense_rank() OVER (PARTITION BY as_of, platform, chart_id ORDER BY snapshot_date DESC) <= 2
