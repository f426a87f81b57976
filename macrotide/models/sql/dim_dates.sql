-- One row per day of the calendar.
SELECT
    md5(day::VARCHAR) AS date_id,
    day AS full_date,
    year(day) AS year,
    month(day) AS month,
    quarter(day) AS quarter,
    dayofweek(day) + 1 AS day_of_week,
    monthname(day) AS month_name,
    isodow(day) <= 5 AS is_weekday,
    date_trunc('month', day)::DATE AS month_start,
    date_trunc('quarter', day)::DATE AS quarter_start
FROM (SELECT range::DATE AS day FROM range(DATE '2010-01-01', DATE '2026-12-31', INTERVAL 1 DAY))
