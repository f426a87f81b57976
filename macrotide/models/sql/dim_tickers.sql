-- Companies with a hashed key.
-- uses: stage_constituents
SELECT md5(ticker) AS ticker_id, *
FROM stage_constituents
