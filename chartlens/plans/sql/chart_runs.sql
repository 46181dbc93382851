-- uses: current_store_rows
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY chart_id ORDER BY snapshot_date DESC) AS issues_back
    FROM current_store_rows
), places AS (
    SELECT chart_id, apple_track_id, snapshot_date, issues_back, min(chart_rank) AS best
    FROM numbered
    WHERE apple_track_id IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *,
        lag(issues_back) OVER (PARTITION BY chart_id, apple_track_id ORDER BY snapshot_date)
            IS DISTINCT FROM issues_back + 1 AS starts_run
    FROM places
), runs AS (
    SELECT *,
        (count(*) FILTER (starts_run) OVER (PARTITION BY chart_id, apple_track_id ORDER BY snapshot_date))::INT
            AS run_number
    FROM marked
)
SELECT chart_id, apple_track_id, run_number, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*) AS issues, min(best) AS peak_rank, first(snapshot_date ORDER BY best, snapshot_date) AS peak_date,
    min(issues_back) = 1 AS ongoing
FROM runs
GROUP BY ALL
