-- The raw rows of a warehouse that has loaded all feeds, and those that its backups bring back.
-- uses: ingest_price_history, ingest_macro_series, backup_restore_macro, ingest_constituents
WITH stamps(table_name, ingested_at, stored, recovered) AS (
    SELECT 'stock_prices', ingested_at, true, true FROM stock_prices
    UNION ALL SELECT 'stock_prices', ingested_at, true, true FROM ingest_price_history
    UNION ALL SELECT 'economic_indicators', ingested_at, true, false FROM ingest_macro_series
    UNION ALL SELECT 'economic_indicators', ingested_at, false, true FROM backup_restore_macro
    UNION ALL SELECT 'index_constituents', ingested_at, true, true FROM ingest_constituents
)
SELECT table_name, make_timestamp(epoch_us(ingested_at))::DATE AS load_date,
    count(*) FILTER (stored) AS rows_before, count(*) FILTER (recovered) AS rows_recovered
FROM stamps
GROUP BY ALL
