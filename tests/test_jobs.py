"""Tests for warehouse batch jobs, including reruns, failures and restarts."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from macrotide.models.market import FACT_MODEL, Market
from macrotide.plans import build, incremental, ingest, queries, refresh
from macrotide.plans.backups import check_backups
from macrotide.rules import NEAR_ZERO_RATES, NORMAL
from macrotide.schemas import RAW_TABLES
from macrotide.sources.tables import read_table
from macrotide.storage.files import Folder
from macrotide.storage.warehouse import Warehouse
from tests.builders import (
    PRICE_HEADER,
    bar,
    download,
    indicator_row,
    get_partition_files,
    frame,
    html_table,
    listing,
    member,
    collect_sorted_rows,
    write_input_folder,
)
from tests.comparison import assert_same_rows, run_sql_definition, run_sql

RUN_DAY = date(2027, 1, 5)


class SimulatedCrash(BaseException):
    """Simulates process termination by bypassing ``except Exception`` handlers."""


def cut_power(*_):
    raise SimulatedCrash


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with one bar in each of three months; the first two have a regime."""
    bars = (bar("A", f"2024-0{month}-05", loaded="2024-04-01") for month in (1, 2, 3))
    rates = (
        indicator_row("FEDFUNDS", f"2024-0{month}-01", 0.5, "2024-04-01")
        for month in (1, 2)
    )
    warehouse.raw_prices.append(frame(spark, "stock_prices", *bars))
    warehouse.raw_indicators.append(frame(spark, "economic_indicators", *rates))
    warehouse.raw_constituents.replace(frame(spark, "index_constituents", member("A")))
    return warehouse


@pytest.fixture
def job(spark, loaded) -> refresh.DailyRefresh:
    lines = ("date,value", "2026-10-01,4", "2026-11-01,5")
    extracts = [
        download(1, "FEDFUNDS", *lines),
        download(2, "GDP", *lines, fetched="2027-01-04"),
    ]
    page = download(
        1, "Large", html_table(listing("A"), listing("B"), listing("C"), listing("D"))
    )
    feeds = {"macro_extracts": extracts, "constituent_pages": [page]}
    return refresh.DailyRefresh(
        loaded,
        RUN_DAY,
        lambda name: frame(spark, name, *feeds[name]),
        floors={"economic_indicators": 4, "stock_prices": 3, "index_constituents": 4},
        retry_delay_seconds=0,
    )


def assert_equals_full_build(warehouse) -> None:
    expected_df = Market.of(warehouse.spark, warehouse).fct_stock_performance
    assert_same_rows(warehouse.fct_stock_performance.read(), expected_df)


def test_repeated_price_ingest_appends_rows_and_overwrites_backup(spark, warehouse):
    lines = (PRICE_HEADER, "2026-01-02,1,1,1,1,1", "?")
    extracts_df = frame(spark, "price_extracts", download(1, "A", *lines))
    universe_df = frame(spark, "symbol_universe", (None, ["A"]))
    for _ in range(2):
        assert ingest.ingest_prices(warehouse, extracts_df, universe_df).count() == 1
    assert warehouse.raw_prices.read().count() == 2
    assert warehouse.price_backups.daily.read().count() == 1
    assert (
        collect_sorted_rows(warehouse.price_rejects.read(), "reason", "line")
        == [("field_count", "?")] * 2
    )


def test_empty_constituent_feed_raises_and_preserves_existing_rows(spark, loaded):
    with pytest.raises(ingest.EmptyFeedError):
        ingest.ingest_constituents(
            loaded, frame(spark, "constituent_pages", download(1, "Large"))
        )
    assert collect_sorted_rows(loaded.table("index_constituents")) == [member("A")]


def test_successful_refresh_logs_all_five_steps(job):
    outcomes = [(outcome.status, outcome.rows_processed) for outcome in job.run()]
    assert outcomes == [("success", row_count) for row_count in (2, 3, 4, 0, 0)]
    log_rows = job.warehouse.run_logs.read().toArrow().to_pylist()
    assert len({row["run_id"] for row in log_rows}) == 5
    assert all(row["run_date"] == row["logged_at"].date() for row in log_rows)
    assert {outcome.status for outcome in job.run()} == {"skipped"}


def test_failing_step_aborts_refresh_after_three_attempts(job):
    *_, last_outcome = replace(job, run_day=date(2027, 1, 4)).run()
    assert (last_outcome.step, last_outcome.status) == (4, "failure")
    assert "backup" in last_outcome.error_message
    statuses = collect_sorted_rows(job.warehouse.run_logs.read(), "status")
    assert statuses == [("failure",)] * 3 + [("success",)] * 3


def test_late_arriving_feed_is_loaded_on_retry(job):
    pending_errors = [FileNotFoundError("not landed yet")]

    def read_late_feed(name: str):
        if pending_errors:
            raise pending_errors.pop()
        return job.read_feed(name)

    first_outcome = next(replace(job, read_feed=read_late_feed).step_by_step())
    assert (first_outcome.status, first_outcome.rows_processed) == ("success", 2)
    assert collect_sorted_rows(job.warehouse.run_logs.read(), "status") == [
        ("failure",),
        ("success",),
    ]


def test_row_count_below_minimum_fails_last_step(job):
    *_, last_outcome = replace(
        job, floors={**job.floors, "economic_indicators": 5}, retries=0
    ).run()
    assert (last_outcome.step, last_outcome.status, last_outcome.rows_processed) == (
        5,
        "failure",
        0,
    )


def test_crash_between_load_and_log_does_not_duplicate_rows(job, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(refresh, "append_run_log", cut_power)
        job.run()
    assert job.run()[0].rows_processed == 2
    assert job.warehouse.table("economic_indicators").count() == 4


def test_restart_resumes_at_failed_step(spark, folder):
    macro_count, price_count, member_count = (
        run_sql(folder, f"FROM {name}").num_rows for name in RAW_TABLES
    )
    last_fetch_date = max(
        run_sql(folder, "FROM macro_extracts")["fetched_at"].to_pylist()
    ).date()
    timestamps = run_sql_definition(folder, "ingest_macro_series")[
        "ingested_at"
    ].to_pylist()
    macro_count += sum(timestamp.date() == last_fetch_date for timestamp in timestamps)
    new_member_count = run_sql_definition(folder, "ingest_constituents").num_rows
    old_counts = (macro_count, price_count, member_count)
    new_counts = (macro_count, price_count, new_member_count)
    assert collect_sorted_rows(
        queries.daily_refresh_restart(spark, folder).drop("task_name")
    ) == [
        (1, 1, "success", *old_counts),
        (1, 2, "failure", *old_counts),
        (2, 1, "skipped", *old_counts),
        (2, 2, "success", *old_counts),
        *((2, step, "success", *new_counts) for step in (3, 4, 5)),
        *((3, step, "skipped", *new_counts) for step in range(1, 6)),
    ]


def test_refresh_fails_below_default_minimum_price_row_count(spark, awkward_folder):
    outcomes_df = queries.daily_refresh(spark, awkward_folder)
    assert collect_sorted_rows(
        outcomes_df, "task_name", "status", "rows_processed"
    ) == [
        ("ingest_fred", "success", 2),
        ("ingest_stocks", "failure", 0),
    ]


def test_backups_are_checked_for_each_logged_run_date(spark, job):
    warehouse = job.warehouse
    warehouse.run_logs.append(frame(spark, "run_logs", ("id", RUN_DAY, *[None] * 6)))
    assert collect_sorted_rows(check_backups(warehouse), "landed") == [(False,)] * 5
    ingest.ingest_macro(warehouse, job.read_feed("macro_extracts"))
    landed_df = check_backups(warehouse).filter("landed AND size_bytes > 0")
    assert collect_sorted_rows(landed_df, "run_date", "feed") == [(RUN_DAY, "FEDFUNDS")]


def test_rebuild_publishes_same_models(spark, loaded):
    first_build = collect_sorted_rows(build.build_warehouse(loaded))
    assert collect_sorted_rows(build.build_warehouse(loaded)) == first_build
    joined_df = spark.sql(
        f"SELECT 1 FROM {FACT_MODEL} JOIN stage_prices USING (price_date)"
    )
    assert joined_df.count() == 3


def test_quality_checks_raise_for_unbuilt_warehouse(warehouse):
    with pytest.raises(LookupError, match="never been built"):
        build.check_warehouse(warehouse)


def test_quality_checks_fail_after_duplicate_price_load(loaded):
    build.build_warehouse(loaded)
    assert build.check_warehouse(loaded)
    loaded.raw_prices.append(loaded.raw_prices.read())
    build.build_warehouse(loaded)
    assert not build.check_warehouse(loaded)
    failed_df = loaded.quality_results.read().filter("NOT passed")
    assert collect_sorted_rows(failed_df) == [
        (FACT_MODEL, "performance_id", "unique", 3, False)
    ]


def test_setup_from_feeds_reports_on_ingested_rows(spark, folder, warehouse, tmp_path):
    ingest_queries = (
        "ingest_macro_series",
        "ingest_price_history",
        "ingest_constituents",
    )
    for table, query in zip(RAW_TABLES, ingest_queries):
        pq.write_table(run_sql_definition(folder, query), tmp_path / f"{table}.parquet")
    report_df = build.set_up_from_feeds(warehouse, partial(read_table, spark, folder))
    assert_same_rows(
        report_df, run_sql_definition(tmp_path, "sector_returns_by_regime")
    )
    checks_df = warehouse.quality_results.read()
    assert_same_rows(checks_df, run_sql_definition(tmp_path, "run_quality_suite"))


def test_refresh_appends_late_bars_and_rewrites_only_relabelled_partitions(
    spark, loaded
):
    fact_table = loaded.fct_stock_performance
    incremental.refresh_fact(loaded)
    january_files = get_partition_files(fact_table, "2024-01")
    revisions = [
        indicator_row("FEDFUNDS", "2024-02-01", 2.0),
        indicator_row("FEDFUNDS", "2024-03-01", 0.1),
    ]
    loaded.raw_indicators.append(frame(spark, "economic_indicators", *revisions))
    loaded.raw_prices.append(frame(spark, "stock_prices", bar("A", "2024-01-05")))

    incremental.refresh_fact(loaded)
    assert_equals_full_build(loaded)
    labels = [
        label
        for _, label in collect_sorted_rows(
            fact_table.read(), "month", "economic_regime"
        )
    ]
    assert labels == [NEAR_ZERO_RATES, NEAR_ZERO_RATES, NORMAL, NEAR_ZERO_RATES]
    assert january_files < set(fact_table.read().inputFiles())

    version = fact_table.version()
    incremental.refresh_fact(loaded)
    assert fact_table.version() == version


def test_refresh_detects_backdated_loads_and_constituent_changes(spark, loaded):
    incremental.refresh_fact(loaded)
    backdated_bar = bar("A", "2024-01-08", loaded="2024-01-09")
    loaded.raw_prices.append(frame(spark, "stock_prices", backdated_bar))
    incremental.refresh_fact(loaded)
    assert_equals_full_build(loaded)
    loaded.raw_constituents.replace(
        frame(spark, "index_constituents", member("A", "Utilities"))
    )
    incremental.refresh_fact(loaded)
    assert_equals_full_build(loaded)


def test_refresh_rewrites_nothing_after_build_or_new_constituent_without_bars(
    spark, loaded
):
    build.build_warehouse(loaded)
    build_version = loaded.fct_stock_performance.version()
    incremental.refresh_fact(loaded)
    assert loaded.fct_stock_performance.version() == build_version
    loaded.raw_constituents.replace(
        frame(spark, "index_constituents", member("A"), member("NEW"))
    )
    incremental.refresh_fact(loaded)
    assert loaded.fct_stock_performance.version().folders == build_version.folders


def test_constituent_change_rewrites_only_partitions_containing_its_ticker(
    spark, loaded
):
    fact_table = loaded.fct_stock_performance
    loaded.raw_prices.append(frame(spark, "stock_prices", bar("b", "2024-02-06")))
    build.build_warehouse(loaded)
    unaffected_files = get_partition_files(fact_table, "2024-01") | get_partition_files(
        fact_table, "2024-03"
    )

    members_with_duplicate = (
        member("A"),
        member("B", "Utilities"),
        member("B", "Materials"),
    )
    loaded.raw_constituents.replace(
        frame(spark, "index_constituents", *members_with_duplicate)
    )
    new_bars = bar("B", "2024-03-06"), bar(None, "2024-03-06")
    loaded.raw_prices.append(frame(spark, "stock_prices", *new_bars))
    incremental.refresh_fact(loaded)
    assert_equals_full_build(loaded)
    assert unaffected_files < set(fact_table.read().inputFiles())
    assert [path.rpartition("=")[2] for path in fact_table.superseded_paths()] == [
        "2024-02"
    ]


def test_refresh_does_not_reread_processed_loads(spark, loaded):
    build.build_warehouse(loaded)
    for file in Path(loaded.path("raw/stock_prices")).rglob("*.parquet"):
        # Corrupt the file so that the refresh fails if it reads it.
        file.write_bytes(b"not a Parquet file")
    loaded.raw_prices.append(frame(spark, "stock_prices", bar("A", "2024-01-08")))
    incremental.refresh_fact(loaded)
    assert loaded.fct_stock_performance.read().count() == 4


def test_warehouse_persists_extended_calendar_and_partition_layout(
    spark, loaded, caplog
):
    out_of_range_bars = (
        bar("A", "2026-12-31"),
        bar("A", "2027-03-01"),
        bar("A", "2028-01-03"),
    )
    loaded.raw_prices.append(frame(spark, "stock_prices", *out_of_range_bars))
    build.build_warehouse(loaded)
    assert "3 fact rows are past the calendar's end" in caplog.text
    january_files = get_partition_files(loaded.fct_stock_performance, "2024-01")

    assert incremental.extend_calendar(loaded, date(2027, 12, 31)) == 1
    extended_version = loaded.fct_stock_performance.version()
    assert incremental.extend_calendar(loaded, date(2027, 12, 31)) == 1
    assert loaded.fct_stock_performance.version() == extended_version
    assert get_partition_files(loaded.fct_stock_performance, "2024-01") == january_files

    reopened = Warehouse(spark, loaded.root)
    assert (reopened.calendar_end, reopened.monthly_from) == (
        date(2028, 1, 1),
        date(2024, 1, 1),
    )
    build.build_warehouse(reopened)
    fact_table = reopened.fct_stock_performance
    assert_same_rows(fact_table.read(), fact_table.read(extended_version))


def test_calendar_extension_reports_newly_covered_bars(spark, tmp_path):
    extract_lines = (
        PRICE_HEADER,
        "2027-01-04,100,110,90,104,1",
        "2027-01-02,100,110,90,150,1",
    )
    existing_bars = (
        bar("A", "2026-12-30"),
        bar("A", "2026-12-31", close=103.0),
        bar("X", "2028-01-03"),
    )
    folder = write_input_folder(
        tmp_path,
        stock_prices=existing_bars,
        index_constituents=[member("A")],
        price_extracts=[download(1, "A", *extract_lines)],
        symbol_universe=[(None, ["A"])],
    )
    assert collect_sorted_rows(queries.extend_calendar(spark, folder)) == [
        (2026, "Energy", 2, 1, 0, 252 * 1, 252 * 2),
        (2027, "Energy", 2, 2, 0, None, 252 * 4),
        (2028, None, 1, 1, 1, None, None),
    ]


def test_interrupted_setup_can_be_rerun(spark, awkward_folder, warehouse, monkeypatch):
    read_feed = partial(read_table, spark, awkward_folder)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(build, "build_warehouse", cut_power)
        build.set_up_from_feeds(warehouse, read_feed)

    def read_feed_without_pages(name: str):
        return (
            read_feed(name).limit(0) if name == "constituent_pages" else read_feed(name)
        )

    report_df = build.set_up_from_feeds(warehouse, read_feed_without_pages)
    assert_same_rows(report_df, queries.feeds_to_regime_report(spark, awkward_folder))


def test_setup_rejects_warehouse_with_unrelated_loads(spark, awkward_folder, loaded):
    with pytest.raises(FileExistsError, match="other loads"):
        build.set_up_from_feeds(loaded, partial(read_table, spark, awkward_folder))


def test_refresh_interrupted_before_publish_can_be_rerun(spark, loaded, monkeypatch):
    incremental.refresh_fact(loaded)
    loaded.raw_prices.append(frame(spark, "stock_prices", bar("A", "2024-01-08")))
    original_publish = Folder.publish

    def crash_on_fact_publish(folder, *names):
        (cut_power if folder.path.endswith(FACT_MODEL) else original_publish)(
            folder, *names
        )

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Folder, "publish", crash_on_fact_publish)
        incremental.refresh_fact(loaded)
    assert loaded.fct_stock_performance.read().count() == 3
    incremental.refresh_fact(loaded)
    assert_equals_full_build(loaded)


def test_price_upsert_updates_only_from_newer_loads(spark, loaded):
    incoming_df = frame(
        spark,
        "stock_prices",
        bar("A", "2024-01-05"),
        bar("a", "2024-02-05", close=55.0),
        bar("A", "2024-03-05", close=66.0, loaded="2024-04-01"),
        bar("A", "2024-04-05"),
    )
    incremental.upsert_prices(loaded, loaded.raw_prices.read())
    incremental.upsert_prices(loaded, incoming_df)
    merged_df = incremental.read_merged_prices(loaded)
    assert [
        row[1:]
        for row in collect_sorted_rows(merged_df, "price_date", "close_price", "action")
    ] == [
        (101, "confirmed"),
        (55, "updated"),
        (101, "kept"),
        (101, "inserted"),
    ]
    incremental.upsert_prices(loaded, incoming_df)
    rerun_df = incremental.read_merged_prices(loaded)
    assert collect_sorted_rows(rerun_df, "action") == [("kept",)] * 4
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))
    assert set(rerun_df.inputFiles()) == set(merged_df.inputFiles())


def test_upserting_one_ticker_does_not_rewrite_other_tickers(spark, loaded):
    other_tickers_df = frame(
        spark, "stock_prices", *(bar(f"X{n}", "2024-01-05") for n in range(20))
    )
    incremental.upsert_prices(loaded, loaded.raw_prices.read().union(other_tickers_df))
    files_before = set(loaded.current_prices.read().inputFiles())
    history = (bar("A", f"2024-0{month}-05", close=50.0) for month in (1, 2, 3))
    incremental.upsert_prices(loaded, frame(spark, "stock_prices", *history))
    files_after = set(loaded.current_prices.read().inputFiles())
    assert files_before < files_after
    assert (
        collect_sorted_rows(spark.read.parquet(*files_after - files_before), "ticker")
        == [("A",)] * 3
    )


def test_market_reads_materialized_bars_unless_stale(spark, loaded):
    def reads_raw_prices() -> bool:
        market = Market.of(spark, loaded)
        baseline = Market(spark, loaded.table)
        assert_same_rows(market.returns, baseline.returns)
        assert_same_rows(market.bar_returns, baseline.bar_returns)
        return any("/raw/" in file for file in market.returns.inputFiles())

    incremental.materialize_latest_bars(loaded)
    assert not reads_raw_prices()
    new_bars = bar("a", "2024-01-05", close=150.0, loaded="2024-04-01"), bar(
        "B", "2024-01-05"
    )
    loaded.raw_prices.append(frame(spark, "stock_prices", *new_bars))
    assert reads_raw_prices()
    incremental.materialize_latest_bars(loaded)
    assert not reads_raw_prices()


def test_repeated_indicator_upsert_leaves_values_unchanged(spark, loaded):
    revision_df = frame(
        spark, "economic_indicators", indicator_row("FEDFUNDS", "2024-01-01", 0.25)
    )
    incremental.upsert_indicators(loaded, loaded.raw_indicators.read())
    incremental.upsert_indicators(loaded, revision_df)
    merged_df = loaded.current_indicators.read()
    values = collect_sorted_rows(merged_df, "initial_value", "latest_value", "action")
    assert values == [(0.5, 0.25, "revised"), (0.5, 0.5, "unchanged")]
    incremental.upsert_indicators(loaded, revision_df)
    assert_same_rows(
        loaded.current_indicators.read().drop("action"), merged_df.drop("action")
    )
