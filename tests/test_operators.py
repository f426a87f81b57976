"""Tests for the reusable operators against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from macrotide.operators.components import connected_components
from macrotide.operators.correlation import Correlator
from macrotide.operators.quantiles import exact_quantiles
from macrotide.operators.tasks import pack_series
from tests.builders import collect_sorted_rows


def find_component_roots(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


def test_quantiles_are_exact_with_low_accuracy_sketch(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(size=5_001),
        "tied": rng.integers(0, 3, 900),
        "one": [4],
    }
    records = [
        {"key": key, "x": float(x)} for key, values in groups.items() for x in values
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist([*records, {"key": "none", "x": None}])
    )
    probabilities = {"least": 0.0, "median": 0.5, "p95": 0.9501, "greatest": 1.0}
    actual = collect_sorted_rows(
        exact_quantiles(df.repartition(5), ["key"], "x", probabilities, accuracy=50)
    )
    assert [key for key, *_ in actual] == sorted(groups)
    for key, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_connected_components_handles_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 140)]
    edges = [
        *itertools.pairwise(chain),
        *star,
        *star,
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    roots_df = connected_components(edges_df, "a", "b")
    assert collect_sorted_rows(roots_df) == sorted(find_component_roots(edges).items())


@pytest.fixture(scope="module")
def gappy_series(spark):
    rng = np.random.default_rng(0)
    values = (
        rng.normal(size=(80, 12)) + np.repeat(rng.normal(size=(80, 3)), 4, axis=1) * 1.3
    )
    values[rng.random(values.shape) < 0.3] = np.nan
    dates = pd.Index(pd.date_range("2024-01-01", periods=80).date, name="price_date")
    wide_pdf = pd.DataFrame(
        values, dates, pd.Index(list("ABCDEFGHIJKL"), name="member")
    )
    wide_pdf["FLAT"] = 0.1
    wide_pdf["SPIKED"] = [1e9, *[0.1] * 79]
    wide_pdf.loc[dates[0], ["A", "B"]] = np.nan
    long_pdf = wide_pdf.stack().dropna().rename("x").reset_index().assign(team="all")
    df = spark.createDataFrame(pa.Table.from_pylist(long_pdf.to_dict("records")))
    return wide_pdf, pack_series(df, ["team", "member"], "x")


@pytest.mark.parametrize("block_size", [3, 512])
def test_tiled_correlations_match_pairwise_correlations(gappy_series, block_size):
    wide_pdf, series_df = gappy_series
    expected = []
    for a, b in itertools.combinations(sorted(wide_pdf), 2):
        overlap_pdf = wide_pdf[[a, b]].dropna()
        if len(overlap_pdf) >= 38:
            has_variance = (overlap_pdf.nunique() > 1).all()
            correlation = (
                pytest.approx(overlap_pdf[a].corr(overlap_pdf[b]))
                if has_variance
                else None
            )
            expected.append(("all", a, b, len(overlap_pdf), correlation))
    assert (
        collect_sorted_rows(
            Correlator("team", "member", 38, block_size).pairs(series_df, series_df)
        )
        == expected
    )


def test_tile_links_and_correlated_pairs_form_same_components(gappy_series):
    _, series_df = gappy_series
    correlator = Correlator("team", "member", min_days=30, block_size=3)
    correlated_df = correlator.pairs(series_df, series_df).where("correlation >= 0.6")
    pairs = collect_sorted_rows(correlated_df, "member_a", "member_b")
    links = collect_sorted_rows(correlator.links(series_df, series_df, 0.6))
    assert pairs
    assert find_component_roots([link[:2] for link in links]) == find_component_roots(
        pairs
    )
    assert sum(count for *_, count in links) == 2 * len(pairs)
