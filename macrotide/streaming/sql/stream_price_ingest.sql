-- A drained stream holds what the batch load would.
-- uses: ingest_price_history
SELECT * FROM ingest_price_history
