-- Each observation's first and latest value after the downloaded ones were merged in.
-- uses: ingest_macro_series
SELECT series_id, date,
    first(value ORDER BY ingested_at, value DESC) AS initial_value,
    last(value ORDER BY ingested_at, value) AS latest_value,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN last(value ORDER BY ingested_at, value) FILTER (NOT is_new) <> latest_value
            THEN 'revised'
        ELSE 'unchanged'
    END AS action
FROM (
    SELECT *, false AS is_new FROM economic_indicators
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ingest_macro_series
)
WHERE series_id IS NOT NULL AND date IS NOT NULL AND isfinite(value)
GROUP BY series_id, date
