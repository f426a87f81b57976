-- The correlation of every two companies of one sub-industry.
-- uses: daily_returns
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sub_industry, count(*) AS common_days,
    CASE
        WHEN min(a.daily_return_pct) < max(a.daily_return_pct)
            AND min(b.daily_return_pct) < max(b.daily_return_pct)
        THEN corr(a.daily_return_pct, b.daily_return_pct)
    END AS correlation
FROM daily_returns a JOIN daily_returns b USING (sub_industry, price_date)
WHERE a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, sub_industry
HAVING count(*) >= 60
