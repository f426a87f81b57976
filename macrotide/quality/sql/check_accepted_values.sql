-- The labels outside their accepted lists.
-- uses: stage_indicators, dim_tickers, dim_economic_regime
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stage_indicators', 'indicator_name', indicator_name
    FROM stage_indicators
    WHERE indicator_name NOT IN (
        'Federal Funds Rate', 'CPI Inflation', 'GDP (Billions USD)', 'Unemployment Rate'
    )
    UNION ALL
    SELECT 'dim_economic_regime', 'economic_regime', economic_regime
    FROM dim_economic_regime
    WHERE economic_regime NOT IN (
        'High Inflation / Tightening', 'High Inflation / Accommodative', 'Near-Zero Rates',
        'High Unemployment', 'Normal'
    )
    UNION ALL
    SELECT 'dim_tickers', 'sector', sector
    FROM dim_tickers
    WHERE sector NOT IN (
        'Technology', 'Financials', 'Health Care', 'Energy', 'Consumer Discretionary',
        'Consumer Staples', 'Industrials', 'Utilities', 'Materials', 'Real Estate',
        'Communication Services', 'Information Technology'
    )
) AS failing (model, column_name, failing_value)
GROUP BY model, column_name, failing_value
