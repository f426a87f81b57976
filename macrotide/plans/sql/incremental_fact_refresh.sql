-- Each month of the fact before and after the last 90 days of loads.
-- uses: fct_stock_performance
WITH cut AS (
    SELECT max(ingested_at) - INTERVAL 2160 HOUR AS instant FROM stock_prices
),
months AS (
    SELECT date_trunc('month', date)::DATE AS month_start,
        max(value) FILTER (series_id = 'FEDFUNDS') AS rate,
        max(value) FILTER (series_id = 'CPIAUCSL') AS cpi,
        max(value) FILTER (series_id = 'UNRATE') AS unemployment
    FROM economic_indicators
    WHERE isfinite(value) AND ingested_at <= (FROM cut)
    GROUP BY ALL
),
labels AS (
    SELECT month_start,
        nullif(lag(cpi, 12) OVER (ORDER BY month_start NULLS FIRST), 0) AS base,
        CASE
            WHEN (cpi - base) / base * 100 > 4 AND rate > 3 THEN 'High Inflation / Tightening'
            WHEN (cpi - base) / base * 100 > 4 AND rate <= 3 THEN 'High Inflation / Accommodative'
            WHEN rate < 1 THEN 'Near-Zero Rates'
            WHEN unemployment > 7 THEN 'High Unemployment'
            ELSE 'Normal'
        END AS regime_before
    FROM months
),
earlier AS (
    SELECT date_trunc('month', price_date)::DATE AS month_start, count(*) AS bars
    FROM clean_prices LEFT JOIN dim_tickers USING (ticker)
    WHERE ingested_at <= (FROM cut)
    GROUP BY ALL
),
later AS (
    SELECT date_trunc('month', price_date)::DATE AS month_start, count(*) AS rows_after,
        max(economic_regime) AS regime_after, avg(daily_return_pct) AS mean_return_pct
    FROM fct_stock_performance
    GROUP BY ALL
)
SELECT month_start, coalesce(bars, 0) AS rows_before, rows_after,
    regime_before, regime_after, mean_return_pct
FROM later LEFT JOIN (earlier LEFT JOIN labels USING (month_start)) USING (month_start)
