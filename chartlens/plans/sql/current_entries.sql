-- uses: all_chart_rows
SELECT * FROM all_chart_rows
QUALIFY row_number() OVER (PARTITION BY platform, snapshot_date, chart_id, chart_rank ORDER BY row_id DESC) = 1
