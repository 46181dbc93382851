-- uses: good_responses
WITH results AS (
    SELECT run_date, request_key, payload -> '$.chart.result[0]' AS result, result -> '$.indicators.quote[0]' AS quote
    FROM good_responses
    WHERE feed = 'price_bars' AND is_last_of_run AND (payload ->> '$.chart.error') IS NULL
), bars AS (
    SELECT run_date, request_key,
        unnest(result ->> '$.timestamp[*]')::BIGINT AS epoch,
        unnest(quote ->> '$.open[*]')::DOUBLE AS open_price,
        unnest(quote ->> '$.high[*]')::DOUBLE AS high_price,
        unnest(quote ->> '$.low[*]')::DOUBLE AS low_price,
        unnest(quote ->> '$.close[*]')::DOUBLE AS close,
        unnest(quote ->> '$.volume[*]')::BIGINT AS volume,
        generate_subscripts(quote ->> '$.close[*]', 1) AS position
    FROM results
), last_bars AS (
    SELECT * FROM bars WHERE epoch IS NOT NULL AND close IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY run_date, request_key)
)
SELECT run_date AS snapshot_date, agency, ticker,
    coalesce(epoch_ms(epoch * 1000)::DATE, run_date) AS trade_date,
    coalesce(nullif(result ->> '$.meta.currency', ''), 'KRW') AS currency,
    open_price, high_price, low_price,
    coalesce(close, (result ->> '$.meta.regularMarketPrice')::DOUBLE) AS close_price,
    volume
FROM results LEFT JOIN last_bars USING (run_date, request_key) JOIN agencies ON quote_symbol = request_key
WHERE close_price IS NOT NULL
