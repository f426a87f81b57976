-- Each load that restated closes of a symbol, and whether it rescaled the history by one factor.
-- uses: clean_prices
WITH loads AS (
    SELECT ticker, price_date, ingested_at, max(close_price) AS close,
        lag(max(close_price)) OVER (PARTITION BY ticker, price_date ORDER BY ingested_at) AS previous
    FROM clean_prices
    WHERE ticker IS NOT NULL
    GROUP BY ticker, price_date, ingested_at
),
restated AS (
    SELECT ticker, ingested_at, count(*) AS restated_bars, min(price_date) AS first_date,
        max(price_date) AS last_date, median(close / previous) AS factor
    FROM loads
    WHERE previous > 0 AND close <> previous
    GROUP BY ALL
),
judged AS (
    SELECT r.*, count(*) AS reloaded_bars,
        count(*) FILTER (abs(close - previous * factor) <= 1.1 * greatest(
            if(round(close, 2) = close, 0.01, 0.0001),
            if(round(previous, 2) = previous, 0.01, 0.0001) * factor
        )) AS fitting
    FROM restated r JOIN loads l USING (ticker, ingested_at)
    WHERE previous > 0 AND price_date <= last_date
    GROUP BY ALL
),
known AS (
    SELECT DISTINCT ticker, price_date AS last_date,
        dense_rank() OVER (PARTITION BY ticker ORDER BY price_date) AS known_bars
    FROM loads
)
SELECT ticker, ingested_at, restated_bars, reloaded_bars, known_bars, first_date, last_date, factor,
    CASE WHEN fitting < 0.9 * reloaded_bars OR 2 * restated_bars <= reloaded_bars THEN false
        WHEN reloaded_bars >= 5 AND 2 * reloaded_bars >= known_bars THEN true
    END AS is_rescaling
FROM judged JOIN known USING (ticker, last_date)
