"""Tests for column expressions against hand-computed values or exact decimal arithmetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macrotide.functions import dates, html, labels, numeric, parsing
from tests.builders import utc_timestamp


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.fixture
def assert_maps(evaluate):
    def check_cases(column_fn, cases):
        assert dict(zip(cases, evaluate(column_fn, cases))) == cases

    return check_cases


def test_round_price_matches_decimal_half_up(evaluate):
    rng = random.Random(0)
    ties = [
        (rng.randrange(10**digits) + 0.5) / 1e4
        for digits in range(1, 14)
        for _ in range(50)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    values = [
        sign * value
        for value in [*ties, *near_ties, 2.00005, 0.00004]
        for sign in (1, -1)
    ]
    expected = [
        float(Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for v in values
    ]
    assert evaluate(lambda _: numeric.round_price("value"), values) == expected


def test_round_price_normalizes_negative_zero(evaluate):
    (zero,) = evaluate(lambda _: numeric.round_price("value"), [-0.00001])
    assert math.copysign(1, zero) == 1


def test_round_price_preserves_large_values_and_nulls_non_finite_values(evaluate):
    values = [1e300, -123456789012345.67, math.nan, math.inf, -math.inf, None]
    assert evaluate(lambda _: numeric.round_price("value"), values) == [
        *values[:2],
        *[None] * 4,
    ]


def test_percent_change_is_null_for_zero_or_null_base(assert_maps):
    assert_maps(
        lambda base: numeric.percent_change(F.lit(3), base),
        {2: 50, 0: None, None: None},
    )


def test_percent_label_rounds_half_to_even(assert_maps):
    assert_maps(
        labels.percent_label,
        {6.25: "6.2%", 18.75: "18.8%", 100.0: "100.0%", 0.0: "0.0%"},
    )


def test_utc_dates_and_hours_ignore_session_time_zone(assert_maps):
    before_midnight = utc_timestamp("2026-01-01T23:59:59.999999")
    midnight = utc_timestamp("2026-01-02")
    before_epoch = utc_timestamp("1969-12-31T23:59:59.5")
    assert_maps(
        dates.utc_date,
        {before_midnight: date(2026, 1, 1), before_epoch: date(1969, 12, 31)},
    )
    assert_maps(
        dates.utc_hour,
        {before_midnight: utc_timestamp("2026-01-01T23:00"), midnight: midnight},
    )
    assert_maps(
        dates.first_day_from,
        {before_midnight: date(2026, 1, 2), midnight: date(2026, 1, 2)},
    )


def test_numbers_are_parsed_strictly(assert_maps):
    invalid_cases = dict.fromkeys(
        [" 1", "1\n", "1d", "NaN", "Infinity", "0x10", ".", "", "1,5", "٣"]
    )
    assert_maps(
        parsing.decimal_number,
        {"+.5e1": 5.0, "5.": 5.0, "-0.25": -0.25, **invalid_cases},
    )
    assert_maps(
        parsing.long_integer, {"-7": -7, "1.0": None, str(2**63): None, **invalid_cases}
    )


def test_listing_date_parses_iso_and_long_formats(assert_maps):
    valid_cases = dict.fromkeys(
        ["1957-03-04", "March 4, 1957", "MARCH 04, 1957"], date(1957, 3, 4)
    )
    invalid_cases = dict.fromkeys(
        ["unknown", "1957-3-4", "Mar 4, 1957", "June 31, 2011", "1957", None]
    )
    assert_maps(parsing.listing_date, valid_cases | invalid_cases)


def test_csv_fields_may_be_quoted(assert_maps):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        'a"b': ['a"b'],
    }
    assert_maps(parsing.csv_fields, cases)


def test_cell_text_extracts_visible_text(assert_maps):
    cases = {
        '<a title="a>b"><b>A</b> &amp; B</a>': "A & B",
        "&amp;lt; &copy; & &#233;&#x1F600;": "&lt; &copy; & é\N{GRINNING FACE}",
        "&lt;b&gt;": "<b>",
        "\t x&nbsp;\N{EM SPACE}\ny ": "x y",
        "&#0;&#99999999999;": "\N{REPLACEMENT CHARACTER}" * 2,
        "1 < 2": "1 < 2",
        " <br/>&nbsp;": None,
    }
    assert_maps(html.cell_text, cases)


def test_extracts_all_rows_from_large_html_table(evaluate):
    page = "<table>" + "<tr><td><b>x</b></td></tr>" * 100_000 + "</table>"
    assert evaluate(
        lambda text: F.size(html.extract_first_table_rows(text)), [page]
    ) == [100_000]
