-- The distinct symbols of the hand-kept lists.
SELECT ticker, count(*) AS times_listed
FROM (SELECT unnest(tickers) AS ticker FROM symbol_universe)
WHERE ticker IS NOT NULL
GROUP BY ticker
