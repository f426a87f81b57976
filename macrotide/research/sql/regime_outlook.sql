-- Expected sector returns up to a year after each regime, by a Markov chain of regimes.
-- uses: daily_returns
WITH RECURSIVE states AS (
    SELECT DISTINCT economic_regime AS state FROM dim_economic_regime WHERE month IS NOT NULL
),
seen AS (
    SELECT a.economic_regime AS state, b.economic_regime AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.economic_regime) AS share
    FROM dim_economic_regime a JOIN dim_economic_regime b ON b.month = a.month + INTERVAL 1 MONTH
    GROUP BY a.economic_regime, b.economic_regime
),
steps AS (
    SELECT state, coalesce(target, state) AS target, coalesce(share, 1) AS share
    FROM states LEFT JOIN seen USING (state)
),
chain (from_regime, months_ahead, state, probability) AS (
    SELECT state, 1::BIGINT, target, share FROM steps
    UNION ALL
    SELECT from_regime, months_ahead + 1, target, sum(probability * share)
    FROM chain JOIN steps USING (state)
    WHERE months_ahead < 12
    GROUP BY ALL
),
state_returns AS (
    SELECT sector, state,
        252 * coalesce(
            avg(daily_return_pct) FILTER (economic_regime = state), avg(daily_return_pct)
        )
            AS state_return
    FROM (SELECT *, unnest((SELECT list(state) FROM states)) AS state FROM daily_returns)
    WHERE sector IS NOT NULL
    GROUP BY sector, state
)
SELECT from_regime, months_ahead, sector,
    sum(probability * state_return) AS expected_return,
    sum(if(state = from_regime, probability, 0)) AS same_regime_probability
FROM chain JOIN state_returns USING (state)
GROUP BY from_regime, months_ahead, sector
