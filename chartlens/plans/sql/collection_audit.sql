-- uses: current_snapshots, current_videos, current_prices
-- uses: current_store_rows, current_streaming_rows, current_weekly_rows
WITH counts AS (
    SELECT 'artist_daily' AS dataset, snapshot_date AS data_date, count(*) AS row_count,
        count(youtube_subscribers) AS subscribers_filled, count(wikipedia_pv_ja) AS pv_ja_filled,
        count(wikipedia_pv_en) AS pv_en_filled
    FROM current_snapshots GROUP BY 2
    UNION ALL SELECT 'video_daily', snapshot_date, count(*), NULL, NULL, NULL FROM current_videos GROUP BY 2
    UNION ALL SELECT 'stock_daily', snapshot_date, count(*), NULL, NULL, NULL FROM current_prices GROUP BY 2
    UNION ALL SELECT 'apple_chart', snapshot_date, count(*), NULL, NULL, NULL FROM current_store_rows GROUP BY 2
    UNION ALL SELECT 'line_chart', snapshot_date, count(*), NULL, NULL, NULL FROM current_streaming_rows GROUP BY 2
    UNION ALL SELECT 'weekly_chart', snapshot_date, count(*), NULL, NULL, NULL FROM current_weekly_rows GROUP BY 2
), due AS (
    SELECT audit_date,
        unnest(['artist_daily', 'video_daily', 'stock_daily', 'apple_chart', 'line_chart', 'weekly_chart']) AS dataset
    FROM (
        SELECT unnest(generate_series(min(data_date), max(data_date), INTERVAL 1 DAY))::DATE AS audit_date FROM counts
    )
)
SELECT due.*, c.* EXCLUDE (dataset)
FROM due
LEFT JOIN counts c ON c.dataset = due.dataset
    AND (data_date = audit_date OR (c.dataset = 'weekly_chart' AND data_date < audit_date))
QUALIFY row_number() OVER (PARTITION BY audit_date, due.dataset ORDER BY data_date DESC) = 1
