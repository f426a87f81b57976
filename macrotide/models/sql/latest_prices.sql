-- The newest version of each bar.
-- uses: clean_prices
SELECT *, count(*) OVER (PARTITION BY ticker, price_date) AS versions
FROM clean_prices
WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date
    ORDER BY ingested_at DESC, close_price DESC, open_price DESC NULLS LAST,
        high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST
) = 1
