-- Each month's label under the largest, the first and the latest value of every figure.
-- uses: dim_economic_regime
WITH readings AS (
    SELECT series_id, date, unnest(['initial', 'latest']) AS reading, unnest([
        first(value ORDER BY ingested_at, value DESC),
        first(value ORDER BY ingested_at DESC, value DESC)
    ]) AS chosen
    FROM economic_indicators
    WHERE isfinite(value)
    GROUP BY series_id, date
),
months AS (
    SELECT reading, date_trunc('month', date)::DATE AS month,
        max(chosen) FILTER (series_id = 'FEDFUNDS') AS rate,
        max(chosen) FILTER (series_id = 'CPIAUCSL') AS cpi,
        max(chosen) FILTER (series_id = 'UNRATE') AS unemployment
    FROM readings
    GROUP BY ALL
),
labels AS (
    SELECT reading, month,
        nullif(lag(cpi, 12) OVER (PARTITION BY reading ORDER BY month NULLS FIRST), 0) AS base,
        CASE
            WHEN (cpi - base) / base * 100 > 4 AND rate > 3 THEN 'High Inflation / Tightening'
            WHEN (cpi - base) / base * 100 > 4 AND rate <= 3 THEN 'High Inflation / Accommodative'
            WHEN rate < 1 THEN 'Near-Zero Rates'
            WHEN unemployment > 7 THEN 'High Unemployment'
            ELSE 'Normal'
        END AS label
    FROM months
)
SELECT month, economic_regime, i.label AS initial_regime, l.label AS latest_regime,
    economic_regime <> i.label OR economic_regime <> l.label AS labels_differ
FROM dim_economic_regime
JOIN (FROM labels WHERE reading = 'initial') i USING (month)
JOIN (FROM labels WHERE reading = 'latest') l USING (month)
