-- The largest value of each regime input per month.
-- uses: stage_indicators
SELECT
    date_trunc('month', indicator_date)::DATE AS month,
    max(indicator_value) FILTER (series_id = 'FEDFUNDS') AS fed_funds_rate,
    max(indicator_value) FILTER (series_id = 'CPIAUCSL') AS cpi,
    max(indicator_value) FILTER (series_id = 'UNRATE') AS unemployment_rate
FROM stage_indicators
GROUP BY ALL
