-- Unlisted symbols that are listed under another spelling.
-- uses: check_ticker_relationship
WITH spellings AS (
    SELECT ticker,
        translate(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '-/', '..')
            AS spelling
    FROM (SELECT ticker FROM check_ticker_relationship UNION SELECT ticker FROM dim_tickers)
)
SELECT orphan.*, min(other.ticker) AS listed_ticker, count(*) AS candidates
FROM check_ticker_relationship orphan
JOIN spellings own ON own.ticker = orphan.ticker
JOIN spellings other ON other.spelling = own.spelling
WHERE other.ticker IN (SELECT ticker FROM dim_tickers)
GROUP BY ALL
