-- The current bars after the downloaded ones were merged in.
-- uses: latest_prices, ingest_price_history
WITH incoming AS (
    SELECT upper(ticker) AS symbol, date AS price_date, ingested_at, {
        'open_price': open::VARCHAR::DECIMAL(18, 4)::DOUBLE,
        'high_price': high::VARCHAR::DECIMAL(18, 4)::DOUBLE,
        'low_price': low::VARCHAR::DECIMAL(18, 4)::DOUBLE,
        'close_price': close::VARCHAR::DECIMAL(18, 4)::DOUBLE,
        'volume': volume
    } AS bar
    FROM ingest_price_history
    QUALIFY row_number() OVER (
        PARTITION BY symbol, price_date
        ORDER BY ingested_at DESC, bar['close_price'] DESC, bar['open_price'] DESC NULLS LAST,
            bar['high_price'] DESC NULLS LAST, bar['low_price'] DESC NULLS LAST,
            volume DESC NULLS LAST
    ) = 1
),
kept AS (
    SELECT ticker AS symbol, price_date, ingested_at,
        struct_pack(open_price, high_price, low_price, close_price, volume) AS bar
    FROM latest_prices
)
SELECT symbol AS ticker, price_date,
    unnest(CASE WHEN n.ingested_at > o.ingested_at OR o.bar IS NULL THEN n.bar ELSE o.bar END),
    greatest(o.ingested_at, n.ingested_at) AS ingested_at,
    CASE
        WHEN o.bar IS NULL THEN 'inserted'
        WHEN n.ingested_at > o.ingested_at AND n.bar IS DISTINCT FROM o.bar THEN 'updated'
        WHEN n.ingested_at > o.ingested_at THEN 'confirmed'
        ELSE 'kept'
    END AS action
FROM kept o FULL JOIN incoming n USING (symbol, price_date)
