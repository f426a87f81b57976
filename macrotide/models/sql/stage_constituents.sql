-- Index members with a ticker, without the run's time stamp.
SELECT * EXCLUDE (ingested_at) REPLACE (upper(ticker) AS ticker)
FROM index_constituents
WHERE ticker IS NOT NULL
