-- Per series and symbol, the raw rows with and without the reloads that changed nothing.
WITH raw AS (
    SELECT 'macro' AS feed, series_id AS feed_key, date, ingested_at,
        [value + 0]::VARCHAR AS content
    FROM economic_indicators
    UNION ALL
    SELECT 'prices', upper(ticker), date, ingested_at,
        (open + 0, high + 0, low + 0, close + 0, volume)::VARCHAR
    FROM stock_prices
),
loads AS (
    SELECT feed, feed_key, date, ingested_at, count(*) AS loaded,
        list_sort(list(DISTINCT content)) AS contents
    FROM raw
    GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE WHEN feed_key IS NULL OR date IS NULL THEN loaded
            WHEN contents = lag(contents) OVER (PARTITION BY feed, feed_key, date ORDER BY ingested_at)
                THEN 0
            ELSE len(contents)
        END AS kept
    FROM loads
)
SELECT feed, feed_key, sum(loaded)::BIGINT AS rows_before, sum(kept)::BIGINT AS rows_after,
    max(ingested_at) FILTER (kept > 0) AS last_change_at
FROM judged
GROUP BY ALL
