-- The calendar with each day's bars and each year's market days.
-- uses: dim_dates, stage_prices
SELECT *,
    is_weekday AND bars > 0 AS is_market_day,
    count(*) FILTER (is_weekday AND bars > 0) OVER (PARTITION BY year) AS market_days_in_year
FROM (
    SELECT *, (SELECT count(*) FROM stage_prices WHERE price_date = full_date) AS bars
    FROM dim_dates
)
