-- uses: artist_days, artist_growth_metrics, pageview_surges
SELECT snapshot_date, artist_name, 'subscriber_milestone' AS alert, youtube_subscribers::DOUBLE AS observed,
    lag(youtube_subscribers::DOUBLE) OVER (PARTITION BY artist_name ORDER BY snapshot_date) AS baseline
FROM artist_days
WHERE youtube_subscribers IS NOT NULL
QUALIFY floor(observed / 1e6) > floor(baseline / 1e6)
UNION ALL
SELECT snapshot_date, artist_name, 'growth_surge', weekly_growth,
    avg(weekly_growth) OVER (
        PARTITION BY artist_name ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS baseline
FROM artist_growth_metrics
QUALIFY baseline > 0 AND weekly_growth >= 2 * baseline
UNION ALL
SELECT snapshot_date, artist_name, 'pageview_surge', pageviews, previous_pageviews FROM pageview_surges
