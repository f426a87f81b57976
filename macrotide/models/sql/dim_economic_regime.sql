-- Each month's figures and regime.
-- uses: monthly_indicators
SELECT
    md5(coalesce(month::VARCHAR, '_null_')) AS regime_id,
    month,
    fed_funds_rate,
    (cpi - base) / nullif(base, 0) * 100 AS inflation_rate_yoy,
    unemployment_rate,
    CASE
        WHEN inflation_rate_yoy > 4 AND fed_funds_rate > 3 THEN 'High Inflation / Tightening'
        WHEN inflation_rate_yoy > 4 AND fed_funds_rate <= 3 THEN 'High Inflation / Accommodative'
        WHEN fed_funds_rate < 1 THEN 'Near-Zero Rates'
        WHEN unemployment_rate > 7 THEN 'High Unemployment'
        ELSE 'Normal'
    END AS economic_regime
FROM (SELECT *, lag(cpi, 12) OVER (ORDER BY month NULLS FIRST) AS base FROM monthly_indicators)
