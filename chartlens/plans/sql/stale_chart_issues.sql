-- uses: current_store_rows
WITH issues AS (
    SELECT chart_id, snapshot_date, count(*) AS chart_size, max(feed_updated) AS stamp,
        list((chart_rank, apple_track_id) ORDER BY chart_rank) AS places
    FROM current_store_rows
    GROUP BY ALL
), compared AS (
    SELECT chart_id, snapshot_date, chart_size, lag(snapshot_date) OVER chart AS previous_date,
        places IS NOT DISTINCT FROM lag(places) OVER chart AS is_stale,
        coalesce(stamp = lag(stamp) OVER chart, false) AS same_stamp
    FROM issues
    WINDOW chart AS (PARTITION BY chart_id ORDER BY snapshot_date)
)
SELECT *,
    (snapshot_date - max(snapshot_date) FILTER (NOT is_stale) OVER (PARTITION BY chart_id ORDER BY snapshot_date))::INT
        AS days_unchanged
FROM compared
