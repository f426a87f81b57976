-- The key values that occur more than once.
-- uses: fct_stock_performance
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stage_constituents', 'ticker', ticker FROM stage_constituents
    UNION ALL SELECT 'dim_tickers', 'ticker_id', ticker_id FROM dim_tickers
    UNION ALL SELECT 'dim_tickers', 'ticker', ticker FROM dim_tickers
    UNION ALL SELECT 'dim_dates', 'date_id', date_id FROM dim_dates
    UNION ALL SELECT 'dim_dates', 'full_date', full_date::VARCHAR FROM dim_dates
    UNION ALL SELECT 'dim_economic_regime', 'regime_id', regime_id FROM dim_economic_regime
    UNION ALL
    SELECT 'fct_stock_performance', 'performance_id', performance_id FROM fct_stock_performance
) AS checked (model, column_name, failing_value)
WHERE failing_value IS NOT NULL
GROUP BY model, column_name, failing_value
HAVING count(*) > 1
