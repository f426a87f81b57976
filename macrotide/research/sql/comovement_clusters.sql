-- The blocks of companies joined by chains of strong correlations.
-- uses: peer_correlations
WITH RECURSIVE edges AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner
    FROM peer_correlations
    WHERE correlation >= 0.6
),
reach (ticker, reached) AS (
    SELECT ticker, ticker FROM daily_returns
    UNION
    SELECT reach.ticker, partner FROM reach JOIN edges ON edges.ticker = reached
)
SELECT ticker, min(reached) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM edges WHERE edges.ticker = reach.ticker) AS links
FROM reach
GROUP BY ticker
