-- Downloads and loaded bars per listed symbol.
-- uses: expand_universe, ingest_price_history
SELECT
    u.ticker,
    u.times_listed,
    (SELECT count(*) FROM price_extracts e WHERE e.ticker = u.ticker) AS extracts,
    count(b.date) AS rows_loaded,
    min(b.date) AS first_date,
    max(b.date) AS last_date,
    count(b.date) = 0 AS skipped
FROM expand_universe u LEFT JOIN ingest_price_history b ON b.ticker = u.ticker
GROUP BY u.ticker, u.times_listed
