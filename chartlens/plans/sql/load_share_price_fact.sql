-- uses: csv_records
WITH history AS (
    SELECT snapshot_date, agency, trade_date, ticker, currency, open_price, high_price, low_price, close_price,
        volume
    FROM stock_daily
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, agency ORDER BY row_id DESC) = 1
), loaded AS (
    SELECT
        dates['snapshot_date'] AS snapshot_date,
        texts['agency'] AS agency,
        dates['trade_date'] AS trade_date,
        texts['ticker'] AS ticker,
        texts['currency'] AS currency,
        decimals['open_price'] AS open_price,
        decimals['high_price'] AS high_price,
        decimals['low_price'] AS low_price,
        decimals['close_price'] AS close_price,
        integers['volume'] AS volume
    FROM csv_records
    WHERE feed = 'csv_stock_daily' AND is_dated
        AND snapshot_date IS NOT NULL AND agency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, agency ORDER BY arrival DESC) = 1
)
SELECT *, 'kept' AS outcome FROM history ANTI JOIN loaded USING (snapshot_date, agency)
UNION ALL
SELECT *, 'updated' FROM loaded SEMI JOIN history USING (snapshot_date, agency)
UNION ALL
SELECT *, 'inserted' FROM loaded ANTI JOIN history USING (snapshot_date, agency)
