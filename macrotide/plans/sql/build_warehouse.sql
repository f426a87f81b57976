-- The size and date span of each model.
-- uses: stage_indicators, fct_stock_performance
SELECT 'stage_indicators' AS model, 'view' AS materialized, count(*) AS row_count,
    min(indicator_date) AS first_date, max(indicator_date) AS last_date
FROM stage_indicators
UNION ALL
SELECT 'stage_prices', 'view', count(*), min(price_date), max(price_date) FROM stage_prices
UNION ALL
SELECT 'stage_constituents', 'view', count(*), min(date_added), max(date_added)
FROM stage_constituents
UNION ALL
SELECT 'dim_tickers', 'table', count(*), min(date_added), max(date_added) FROM dim_tickers
UNION ALL
SELECT 'dim_dates', 'table', count(*), min(full_date), max(full_date) FROM dim_dates
UNION ALL
SELECT 'dim_economic_regime', 'table', count(*), min(month), max(month) FROM dim_economic_regime
UNION ALL
SELECT 'fct_stock_performance', 'table', count(*), min(price_date), max(price_date)
FROM fct_stock_performance
