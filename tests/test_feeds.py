"""Tests for feed parsing against hand-computed results. Malformed inputs are synthetic."""

import json
import os
from datetime import date

from macrotide.models.membership import constituent_history
from macrotide.sources.constituent_feed import current_members, page_audit
from macrotide.sources.landing import read_landed
from macrotide.sources.macro_feed import macro_observations
from macrotide.sources.price_feed import validate_lines, price_bars, symbol_load_report
from tests.builders import (
    PRICE_HEADER,
    utc_timestamp,
    download,
    frame,
    html_table,
    listing,
    collect_sorted_rows,
)


def create_price_feed_inputs(spark, *extracts):
    universe_df = frame(spark, "symbol_universe", ("Energy", ["AAA", "BBB", "AAA"]))
    return frame(spark, "price_extracts", *extracts), universe_df


def test_price_columns_are_mapped_by_header_name(spark):
    header = "VOLUME,\"('Close', 'AAA')\",Note,low,high,open,Date"
    bars_df = price_bars(
        *create_price_feed_inputs(
            spark, download(1, "AAA", header, "5,4,x,,NaN,1,2026-01-02")
        )
    )
    assert collect_sorted_rows(bars_df) == [
        (
            "AAA",
            date(2026, 1, 2),
            1,
            None,
            None,
            4,
            5,
            utc_timestamp("2027-01-05T08:00"),
        )
    ]


def test_price_lines_get_first_matching_reject_reason(spark):
    reason_by_line = {
        "2026-01-02,1,1,1,1,1": None,
        "someday,1": "field_count",
        "2026-02-30,x,1,1,1,1": "bad_date",
        "2009-01-02,1,1,1,1,1.5": "bad_number",
        "2026-01-02,1e999,1,1,1,1": "bad_number",
        "2009-01-02,1,1,1,0,1": "before_start",
        "2026-01-02,1,1,1,,1": "no_close",
    }
    validated_df = validate_lines(
        *create_price_feed_inputs(
            spark, download(1, "AAA", PRICE_HEADER, "", *reason_by_line)
        )
    )
    expected = [
        (line_no, *entry)
        for line_no, entry in enumerate(reason_by_line.items(), start=3)
    ]
    assert collect_sorted_rows(validated_df, "line_no", "line", "reason") == expected


def test_symbol_with_only_invalid_lines_is_reported_as_skipped(spark):
    feed_inputs = create_price_feed_inputs(
        spark,
        download(1, "AAA", PRICE_HEADER, "2026-01-02,1,1,1,1,1"),
        download(2, "BBB", PRICE_HEADER, "2026-01-02,1,1,1,oops,1"),
    )
    report_df = symbol_load_report(*feed_inputs).drop("first_date", "last_date")
    assert collect_sorted_rows(report_df) == [
        ("AAA", 2, 1, 1, False),
        ("BBB", 1, 1, 0, True),
    ]


def test_missing_macro_values_and_unknown_series_are_dropped(spark):
    lines = ("date,value", "2024-01-01,5.33\r", "2024-02-01,.", "2009-12-01,0.12")
    extracts_df = frame(
        spark, "macro_extracts", download(1, "GDP", *lines), download(2, "X", *lines)
    )
    observations_df = macro_observations(extracts_df).drop("ingested_at")
    assert collect_sorted_rows(observations_df) == [("GDP", date(2024, 1, 1), 5.33)]


def test_unusable_pages_do_not_remove_members_or_close_validity_intervals(spark):
    two_member_page = html_table(listing("a"), listing(" x.b\t", added="?"))
    one_member_page = html_table(listing("A"))
    contents = [
        two_member_page,
        "<p>Try again later</p>",
        one_member_page,
        two_member_page,
        html_table(),
    ]
    downloads = (
        download(n, "Large", page, fetched=f"202{n}-01-01")
        for n, page in enumerate(contents)
    )
    pages_df = frame(spark, "constituent_pages", *downloads)

    members_df = current_members(pages_df)
    assert collect_sorted_rows(members_df, "ticker", "date_added") == [
        ("A", date(2011, 6, 9)),
        ("X.B", None),
    ]
    assert collect_sorted_rows(
        constituent_history(pages_df), "ticker", "valid_from", "valid_to"
    ) == [
        ("A", utc_timestamp("2020-01-01"), None),
        ("X.B", utc_timestamp("2020-01-01"), utc_timestamp("2022-01-01")),
        ("X.B", utc_timestamp("2023-01-01"), None),
    ]
    unusable_df = page_audit(pages_df).filter("verdict != 'usable'")
    assert collect_sorted_rows(unusable_df, "page_id", "verdict") == [
        (1, "no_table"),
        (4, "no_rows"),
    ]


def test_downloaded_files_are_read_as_a_feed(spark, tmp_path):
    file = tmp_path / "prices" / "X B" / "monday.csv"
    file.parent.mkdir(parents=True)
    file.write_bytes(f"{PRICE_HEADER}\n2026-01-02,1,2,1,2,3\n".encode() + b"\xff\xfe")
    fetched_at = utc_timestamp("2027-01-04T09:00")
    os.utime(file, (fetched_at.timestamp(),) * 2)
    (tmp_path / "symbol_universe.json").write_text(
        json.dumps({"sector": "S", "tickers": ["X B"]})
    )

    table_names = ("price_extracts", "symbol_universe")
    feed_inputs = (read_landed(spark, str(tmp_path), name) for name in table_names)
    assert collect_sorted_rows(price_bars(*feed_inputs)) == [
        ("X B", date(2026, 1, 2), 1, 2, 1, 2, 3, fetched_at)
    ]


def test_zero_byte_download_is_reported_as_empty(spark, tmp_path):
    file = tmp_path / "prices" / "X B" / "monday.csv"
    file.parent.mkdir(parents=True)
    file.touch()
    file.with_name("_SUCCESS").touch()
    extracts_df = read_landed(spark, str(tmp_path), "price_extracts")
    validated_df = validate_lines(
        extracts_df, frame(spark, "symbol_universe", (None, ["X B"]))
    )
    assert collect_sorted_rows(validated_df, "ticker", "line_no", "reason") == [
        ("X B", 0, "empty")
    ]
