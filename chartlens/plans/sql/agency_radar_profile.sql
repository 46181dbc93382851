-- uses: counted_scores
SELECT snapshot_date, agency,
    coalesce(sum(subscribers_norm) / nullif(max(sum(subscribers_norm)) OVER week, 0), 0) AS subscribers,
    coalesce(sum(views_norm) / nullif(max(sum(views_norm)) OVER week, 0), 0) AS views,
    coalesce(sum(pageviews_norm) / nullif(max(sum(pageviews_norm)) OVER week, 0), 0) AS pageviews,
    coalesce(sum(chart_norm) / nullif(max(sum(chart_norm)) OVER week, 0), 0) AS chart
FROM counted_scores
GROUP BY snapshot_date, agency
WINDOW week AS (PARTITION BY snapshot_date)
