-- The correlation of every two sectors under each regime.
-- uses: regime_sector_days
SELECT economic_regime, a.sector AS sector_a, b.sector AS sector_b, count(*) AS common_days,
    CASE
        WHEN min(a.sector_return_pct) < max(a.sector_return_pct)
            AND min(b.sector_return_pct) < max(b.sector_return_pct)
        THEN corr(a.sector_return_pct, b.sector_return_pct)
    END AS correlation
FROM regime_sector_days a JOIN regime_sector_days b USING (economic_regime, price_date)
WHERE a.sector < b.sector
GROUP BY economic_regime, a.sector, b.sector
HAVING count(*) >= 20
