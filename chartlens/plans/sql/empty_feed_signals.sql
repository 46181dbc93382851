-- uses: current_snapshots
WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS audit_date
    FROM (
        SELECT snapshot_date FROM artist_daily
        UNION SELECT snapshot_date FROM apple_chart
        UNION SELECT snapshot_date FROM line_chart
    )
)
SELECT audit_date, 'artist_snapshot_missing' AS warning FROM days ANTI JOIN artist_daily ON snapshot_date = audit_date
UNION ALL
SELECT audit_date, 'apple_chart_missing' FROM days ANTI JOIN apple_chart ON snapshot_date = audit_date
UNION ALL
SELECT audit_date, 'line_chart_missing' FROM days ANTI JOIN line_chart ON snapshot_date = audit_date
UNION ALL
SELECT snapshot_date, 'subscribers_empty' FROM current_snapshots GROUP BY 1 HAVING count(youtube_subscribers) = 0
