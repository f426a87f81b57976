-- A drained stream holds what the batch report would.
-- uses: sector_returns_by_regime
SELECT * FROM sector_returns_by_regime
