-- How late each series' figures of each year first arrived, and how they were revised.
WITH figures AS (
    SELECT series_id, date,
        make_timestamp(epoch_us(min(ingested_at)))::DATE - date AS lag_days,
        first(value ORDER BY ingested_at, value DESC) AS initial,
        last(value ORDER BY ingested_at, value) AS latest
    FROM economic_indicators
    WHERE series_id IS NOT NULL AND date IS NOT NULL AND isfinite(value)
    GROUP BY series_id, date
)
SELECT series_id, year(date) AS year,
    count(*) AS observations,
    median(lag_days) AS median_lag_days,
    max(lag_days) AS longest_lag_days,
    count(*) FILTER (latest <> initial) AS revised,
    avg(abs((latest - initial) / nullif(initial, 0) * 100)) AS mean_revision_pct
FROM figures
GROUP BY ALL
