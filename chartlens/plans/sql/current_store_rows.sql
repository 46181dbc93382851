SELECT * FROM apple_chart
QUALIFY row_number() OVER (PARTITION BY snapshot_date, chart_id, chart_rank ORDER BY row_id DESC) = 1
