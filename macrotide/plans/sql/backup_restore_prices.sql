-- All raw bars, dated by the latest load, with prices that are not finite as null.
SELECT
    (SELECT make_timestamp(epoch_us(max(ingested_at)))::DATE FROM stock_prices) AS snapshot_date,
    ticker,
    date,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    volume,
    ingested_at
FROM stock_prices
