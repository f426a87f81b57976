-- The failures of each of the 33 assertions.
-- uses: check_unique, check_accepted_values
WITH null_counts AS (
    SELECT 'stage_indicators' AS model, *
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['series_id', 'indicator_date', 'indicator_value',
            'indicator_name']))
        FROM stage_indicators
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_prices', *
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['ticker', 'price_date', 'close_price'])) FROM stage_prices
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_constituents', *
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['ticker', 'sector', 'company_name']))
        FROM stage_constituents
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_tickers', *
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['ticker_id', 'ticker', 'sector'])) FROM dim_tickers
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_dates', *
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['date_id', 'full_date'])) FROM dim_dates
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_economic_regime', 'regime_id', count(*) - count(regime_id) FROM dim_economic_regime
    UNION ALL
    SELECT 'fct_stock_performance', *
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['performance_id', 'ticker', 'price_date', 'close_price',
            'sector', 'ticker_id']))
        FROM fct_stock_performance
    ) ON COLUMNS(*))
),
value_checks (model, column_name, check_name) AS (
    VALUES
        ('stage_constituents', 'ticker', 'unique'),
        ('dim_tickers', 'ticker_id', 'unique'),
        ('dim_tickers', 'ticker', 'unique'),
        ('dim_dates', 'date_id', 'unique'),
        ('dim_dates', 'full_date', 'unique'),
        ('dim_economic_regime', 'regime_id', 'unique'),
        ('fct_stock_performance', 'performance_id', 'unique'),
        ('stage_indicators', 'indicator_name', 'accepted_values'),
        ('dim_tickers', 'sector', 'accepted_values'),
        ('dim_economic_regime', 'economic_regime', 'accepted_values')
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, name AS column_name, 'not_null' AS check_name, value AS failures FROM null_counts
    UNION ALL
    SELECT model, column_name, check_name, count(failing_value)
    FROM value_checks
    LEFT JOIN (FROM check_unique UNION ALL FROM check_accepted_values) USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'fct_stock_performance', 'ticker_id', 'relationships', count(*)
    FROM fct_stock_performance
    WHERE ticker_id IS NOT NULL AND ticker_id NOT IN (SELECT ticker_id FROM dim_tickers)
)
