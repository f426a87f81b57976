-- How current each series and symbol is, and how often it was loaded.
SELECT feed, feed_key,
    count(*) AS row_count,
    count(DISTINCT date) AS dates,
    count(DISTINCT ingested_at) AS loads,
    max(date) AS last_date,
    max(ingested_at) AS last_ingested_at,
    max(max(date)) OVER (PARTITION BY feed) - max(date) AS days_behind
FROM (
    SELECT 'macro' AS feed, series_id AS feed_key, date, ingested_at FROM economic_indicators
    UNION ALL
    SELECT 'prices', upper(ticker), date, ingested_at FROM stock_prices
)
WHERE feed_key IS NOT NULL AND date IS NOT NULL
GROUP BY feed, feed_key
