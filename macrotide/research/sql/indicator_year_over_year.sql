-- Each series' monthly value against the same month a year before.
-- uses: stage_indicators
WITH months AS (
    SELECT series_id, date_trunc('month', indicator_date)::DATE AS month,
        max(indicator_value) AS indicator_value
    FROM stage_indicators
    WHERE series_id IS NOT NULL AND indicator_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.indicator_value AS year_ago_value,
    (m.indicator_value - year_ago_value) / nullif(year_ago_value, 0) * 100 AS yoy_pct
FROM months m
LEFT JOIN months p ON p.series_id = m.series_id AND p.month = m.month - INTERVAL 12 MONTH
