-- Usable bars, without the run's time stamp.
-- uses: clean_prices
SELECT * EXCLUDE (ingested_at)
FROM clean_prices
