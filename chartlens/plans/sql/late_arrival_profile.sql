WITH landings (dataset, natural_key, snapshot_date, row_id, landed_at) AS (
    SELECT 'artist_daily', [agency, artist_name], snapshot_date, row_id, landed_at FROM artist_daily
    UNION ALL SELECT 'video_daily', [video_id, selection], snapshot_date, row_id, landed_at FROM video_daily
    UNION ALL SELECT 'stock_daily', [agency], snapshot_date, row_id, landed_at FROM stock_daily
    UNION ALL SELECT 'apple_chart', [chart_id, chart_rank::VARCHAR], snapshot_date, row_id, landed_at FROM apple_chart
    UNION ALL SELECT 'line_chart', [chart_id, chart_rank::VARCHAR], snapshot_date, row_id, landed_at FROM line_chart
    UNION ALL SELECT 'weekly_chart', [chart_id, chart_rank::VARCHAR], snapshot_date, row_id, landed_at FROM weekly_chart
), marked AS (
    SELECT dataset, (make_timestamp(epoch_us(landed_at))::DATE - snapshot_date)::INT AS days_late,
        row_number() OVER (versions ORDER BY landed_at) = 1 AS is_first,
        row_number() OVER (versions ORDER BY row_id DESC) = 1 AS is_final
    FROM landings
    WINDOW versions AS (PARTITION BY dataset, natural_key, snapshot_date)
)
SELECT dataset, days_late, count(*) FILTER (is_first) AS keys_landed, count(*) FILTER (is_final) AS keys_settled
FROM marked
WHERE is_first OR is_final
GROUP BY dataset, days_late
