-- The regime report with every loaded bar against that with one current bar per symbol and day.
-- uses: fct_stock_performance, latest_prices, clean_prices
WITH reported AS (
    SELECT economic_regime, sector, count(*) AS days, avg(daily_return_pct) * 252 AS figure
    FROM fct_stock_performance
    WHERE is_weekday AND economic_regime IS NOT NULL
    GROUP BY ALL
),
current_bars AS (
    SELECT ticker, price_date, open_price, close_price FROM latest_prices
    UNION ALL
    SELECT ticker, price_date, open_price, close_price FROM clean_prices WHERE ticker IS NULL
),
once AS (
    SELECT economic_regime, sector, count(*) AS days,
        avg(((close_price - open_price) / nullif(open_price, 0) * 100)::VARCHAR::DECIMAL(18, 4)::DOUBLE)
            * 252 AS figure
    FROM current_bars
    JOIN dim_dates ON full_date = price_date AND is_weekday
    JOIN dim_economic_regime regime ON regime.month = month_start
    LEFT JOIN (SELECT ticker, min(sector) AS sector FROM dim_tickers GROUP BY ALL) USING (ticker)
    GROUP BY ALL
)
SELECT r.economic_regime, r.sector,
    r.days AS reported_days, coalesce(o.days, 0) AS current_days,
    r.figure AS reported_return, o.figure AS current_return, r.figure - o.figure AS distortion
FROM reported r
LEFT JOIN once o ON o.economic_regime = r.economic_regime AND o.sector IS NOT DISTINCT FROM r.sector
