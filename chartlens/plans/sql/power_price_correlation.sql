-- uses: current_prices, agency_power_daily
WITH pairs AS (
    SELECT p.agency, trade_date, close_price, youtube_subscribers
    FROM (FROM current_prices QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY agency, trade_date)) p
    JOIN agency_power_daily a ON a.agency = p.agency AND a.snapshot_date = trade_date
    WHERE youtube_subscribers IS NOT NULL
)
SELECT agency, count(trade_date) AS pairs, min(trade_date) AS first_date, max(trade_date) AS last_date,
    CASE WHEN count(DISTINCT close_price) > 1 AND count(DISTINCT youtube_subscribers) > 1
        THEN corr(close_price, youtube_subscribers)
    END AS correlation
FROM (SELECT DISTINCT agency FROM stock_daily) LEFT JOIN pairs USING (agency)
GROUP BY agency
