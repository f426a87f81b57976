"""Tests for the ML models: held-out accuracy, look-ahead bias and label leakage."""

import hashlib
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macrotide.learning.behaviour import cluster_tickers
from macrotide.learning.latent_states import infer_latent_regimes
from macrotide.learning.nowcast import nowcast_regimes
from macrotide.learning.ranges import forecast_ranges
from macrotide.learning.sectors import predict_sectors
from macrotide.models.market import Market
from macrotide.research.sectors import sector_days
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def market(spark, sample_folder, request) -> Market:
    return Market.of(spark, str(Path(sample_folder).with_name(request.param)))


@pytest.fixture(scope="module")
def awkward(spark, awkward_folder) -> Market:
    return Market.of(spark, awkward_folder)


def test_clusters_converge_and_are_tighter_than_single_feature_quintiles(market):
    clusters = cluster_tickers(market.bar_returns).toArrow().to_pandas()
    features = clusters[["mean_return", "volatility", "liquidity"]]
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert set(clusters.cluster_id) <= set(range(5))
    assert (
        centroids.index[distances.argmin(axis=1)] == clusters.cluster_id
    ).mean() >= 0.95
    for _, feature in scaled.items():
        quintiles = pd.qcut(feature.rank(method="first"), 5, labels=False).rename(
            "band"
        )
        assert compute_inertia(clusters.cluster_id) <= compute_inertia(quintiles)


def test_clusters_do_not_depend_on_partitioning(awkward):
    returns_df = awkward.bar_returns
    assert_same_rows(
        cluster_tickers(returns_df), cluster_tickers(returns_df.repartition(3))
    )


def test_sector_predictions_beat_majority_class_baseline(market):
    test_set = (
        predict_sectors(market.sector_returns)
        .where("split = 'test'")
        .toArrow()
        .to_pandas()
    )
    accuracy = (test_set.sector == test_set.predicted_sector).mean()
    assert accuracy >= 0.25
    if len(test_set) >= 100:
        assert accuracy >= test_set.sector.value_counts(normalize=True).max() + 0.2


def test_held_out_sectors_do_not_influence_predictions(spark, sample_folder):
    returns_df = Market.of(spark, sample_folder).sector_returns
    expected = collect_sorted_rows(
        predict_sectors(returns_df), "ticker", "split", "predicted_sector"
    )
    test_tickers = [ticker for ticker, split, _ in expected if split == "test"]
    assert {
        hashlib.md5(ticker.encode()).hexdigest()[0] for ticker in test_tickers
    } == set("0123")
    masked_sector = F.when(F.col("ticker").isin(test_tickers), "Hidden").otherwise(
        F.col("sector")
    )
    predictions_df = predict_sectors(returns_df.withColumn("sector", masked_sector))
    assert (
        collect_sorted_rows(predictions_df, "ticker", "split", "predicted_sector")
        == expected
    )


def test_every_unlisted_symbol_gets_a_known_sector(awkward):
    predictions_df = predict_sectors(awkward.sector_returns)
    sector_by_ticker = dict(
        collect_sorted_rows(predictions_df, "ticker", "predicted_sector")
    )
    assert sector_by_ticker["X-B"] == "Financials"
    assert None not in sector_by_ticker.values()


def test_nowcast_beats_majority_class_baseline(market):
    predictions = (
        nowcast_regimes(market.bar_returns, market.dim_economic_regime)
        .dropna()
        .toPandas()
    )
    train_df = market.regime_returns.where(F.col("price_date") < date(2023, 1, 1))
    daily_labels_df = train_df.select("price_date", "economic_regime").distinct()
    (majority_label,) = daily_labels_df.select(F.mode("economic_regime")).first()
    actual = predictions.economic_regime
    assert (actual == predictions.predicted_regime).mean() > (
        actual == majority_label
    ).mean()


def test_nowcast_does_not_use_future_bars_or_labels(awkward):
    returns_df = awkward.bar_returns
    regimes_df = awkward.dim_economic_regime
    before_cutoff = F.col("price_date") < date(2024, 6, 12)
    truncated_df = nowcast_regimes(
        returns_df.where(before_cutoff),
        regimes_df.where(F.col("month") < date(2023, 1, 1)),
    )
    full_history_df = nowcast_regimes(returns_df, regimes_df).where(before_cutoff)
    assert_same_rows(
        truncated_df.drop("economic_regime"), full_history_df.drop("economic_regime")
    )


def test_range_forecast_beats_previous_range_baseline(market):
    forecasts = forecast_ranges(market.bar_returns).toArrow().to_pandas()
    mae = (forecasts.predicted_range_pct - forecasts.range_pct).abs().mean()
    assert (
        mae <= 0.95 * (forecasts.previous_range_pct - forecasts.range_pct).abs().mean()
    )


def test_range_forecast_does_not_use_same_day_or_future_bars(awkward):
    returns_df = awkward.bar_returns
    cutoff = date(2026, 6, 4)
    perturbed_high = F.col("high_price") * F.when(
        F.col("price_date") >= cutoff, 2
    ).otherwise(1)
    original, perturbed = (
        forecast_ranges(bars_df)
        .where(F.col("price_date") <= cutoff)
        .drop("range_pct")
        .toArrow()
        for bars_df in (returns_df, returns_df.withColumn("high_price", perturbed_high))
    )
    assert cutoff in original["price_date"].to_pylist()
    assert original["predicted_range_pct"].to_pandas().between(0, 1e6).all()
    assert_same_rows(perturbed, original)


def test_latent_states_recover_synthetic_volatility_regimes(spark, awkward):
    rng = np.random.default_rng(0)
    daily_returns = [
        {"sector": sector, "price_date": price_date, "sector_return_pct": return_pct}
        for price_date in pd.bdate_range("2011-01-01", "2016-12-31").date
        for sector, return_pct in zip(
            "ABCD", rng.normal(0, 5 if price_date.year % 2 else 1, size=4)
        )
    ]
    returns_df = spark.createDataFrame(pa.Table.from_pylist(daily_returns))
    states_df = infer_latent_regimes(returns_df, awkward.dim_economic_regime, states=2)
    monthly_states = collect_sorted_rows(states_df, "month", "latent_state")
    assert len(monthly_states) == 72
    assert sum(state == month.year % 2 for month, state in monthly_states) >= 70


def test_latent_states_are_persistent_and_beat_majority_regime_baseline(spark, folder):
    market = Market.of(spark, folder)
    states_df = infer_latent_regimes(
        sector_days(market.sector_returns), market.dim_economic_regime
    )
    months = states_df.toArrow().sort_by("month").to_pandas()
    assert months.month.is_unique
    assert months.state_probability.between(0.2, 1).all()
    assert (months.latent_state.diff() == 0).mean() > 0.7
    assert (
        months.agrees.dropna().mean()
        > months.economic_regime.value_counts(normalize=True).max()
    )
