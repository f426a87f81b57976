-- Usable bars with their load times. Going through text rounds a double's decimal form.
SELECT
    upper(ticker) AS ticker,
    date AS price_date,
    try_cast(open::VARCHAR AS DECIMAL(18, 4))::DOUBLE AS open_price,
    try_cast(high::VARCHAR AS DECIMAL(18, 4))::DOUBLE AS high_price,
    try_cast(low::VARCHAR AS DECIMAL(18, 4))::DOUBLE AS low_price,
    try_cast(close::VARCHAR AS DECIMAL(18, 4))::DOUBLE AS close_price,
    volume,
    ingested_at
FROM stock_prices
WHERE isfinite(close) AND close > 0 AND date >= DATE '2010-01-01'
