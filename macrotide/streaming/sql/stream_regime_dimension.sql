-- A drained stream holds what a full build would.
-- uses: dim_economic_regime
SELECT * FROM dim_economic_regime
