-- Sector returns by the regime that the macro rows loaded before each day imply.
-- uses: daily_returns
WITH releases AS (
    SELECT series_id, date, value, min(epoch_us(ingested_at)) AS first_seen
    FROM economic_indicators
    WHERE isfinite(value)
    GROUP BY ALL
),
months AS (
    SELECT price_date, date_trunc('month', date) AS month,
        max(value) FILTER (series_id = 'FEDFUNDS') AS rate,
        max(value) FILTER (series_id = 'CPIAUCSL') AS cpi,
        max(value) FILTER (series_id = 'UNRATE') AS unemployment
    FROM (SELECT DISTINCT price_date FROM daily_returns)
    JOIN releases ON first_seen < epoch_us(price_date::TIMESTAMP)
    GROUP BY ALL
),
figures AS (
    SELECT *,
        lag(cpi, 12) OVER (PARTITION BY price_date ORDER BY month NULLS FIRST) AS base,
        (cpi - base) / nullif(base, 0) * 100 AS inflation
    FROM months
),
known AS (
    SELECT price_date, arg_max(
        CASE
            WHEN inflation > 4 AND rate > 3 THEN 'High Inflation / Tightening'
            WHEN inflation > 4 AND rate <= 3 THEN 'High Inflation / Accommodative'
            WHEN rate < 1 THEN 'Near-Zero Rates'
            WHEN unemployment > 7 THEN 'High Unemployment'
            ELSE 'Normal'
        END,
        month
    ) AS known_regime
    FROM figures
    WHERE month IS NOT NULL AND rate + inflation + unemployment IS NOT NULL
    GROUP BY price_date
)
SELECT known_regime, sector, 252 * avg(daily_return_pct) AS annualized_return,
    count(*) AS trading_days, count(*) FILTER (economic_regime = known_regime) AS agreeing_days
FROM daily_returns JOIN known USING (price_date)
GROUP BY known_regime, sector
