-- uses: current_store_rows
SELECT snapshot_date, country, count(DISTINCT chart_id) AS charts, count(*) AS chart_rows,
    count(*) FILTER (in_genre) AS genre_rows, round_even(1000 * genre_rows / chart_rows, 0) / 10 AS share_pct
FROM current_store_rows
GROUP BY snapshot_date, country
