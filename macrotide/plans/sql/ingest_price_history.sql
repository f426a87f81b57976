-- The bars that the price load takes.
-- uses: price_lines
SELECT ticker, date, open, high, low, close, volume, ingested_at
FROM price_lines
WHERE reason IS NULL
