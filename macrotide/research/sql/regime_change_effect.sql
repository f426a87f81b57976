-- Sector returns in the three months before and after each kind of regime change.
-- uses: daily_returns
WITH changes AS (
    SELECT m.month, p.economic_regime AS from_regime, m.economic_regime AS to_regime
    FROM dim_economic_regime m JOIN dim_economic_regime p ON p.month = m.month - INTERVAL 1 MONTH
    WHERE from_regime <> to_regime
),
spans AS (
    SELECT from_regime, to_regime, sector,
        avg(daily_return_pct) FILTER (price_date < month) AS earlier,
        avg(daily_return_pct) FILTER (price_date >= month) AS later
    FROM changes
    JOIN daily_returns
        ON price_date >= month - INTERVAL 3 MONTH AND price_date < month + INTERVAL 3 MONTH
    WHERE sector IS NOT NULL
    GROUP BY month, from_regime, to_regime, sector
)
SELECT from_regime, to_regime, sector, count(*) AS changes,
    252 * avg(earlier) AS return_before, 252 * avg(later) AS return_after
FROM spans
WHERE earlier IS NOT NULL AND later IS NOT NULL
GROUP BY ALL
