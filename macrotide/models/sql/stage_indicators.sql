-- Macro observations with a finite value and their series' labels, without the run's time stamp.
SELECT series_id, date AS indicator_date, value AS indicator_value, indicator_name, frequency
FROM economic_indicators
LEFT JOIN (
    VALUES
        ('FEDFUNDS', 'Federal Funds Rate', 'monthly'),
        ('CPIAUCSL', 'CPI Inflation', 'monthly'),
        ('GDP', 'GDP (Billions USD)', 'quarterly'),
        ('UNRATE', 'Unemployment Rate', 'monthly')
) AS known (series_id, indicator_name, frequency) USING (series_id)
WHERE isfinite(value)
