-- A drained stream holds the newest version of each bar.
-- uses: latest_prices
SELECT * EXCLUDE (versions) FROM latest_prices
