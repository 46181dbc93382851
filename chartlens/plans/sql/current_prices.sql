SELECT * FROM stock_daily QUALIFY row_number() OVER (PARTITION BY snapshot_date, agency ORDER BY row_id DESC) = 1
