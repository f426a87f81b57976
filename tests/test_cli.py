"""Tests for the CLI, invoked the way a scheduler would invoke it."""

import pytest

from macrotide.catalog import QUERIES
from macrotide.cli import main
from macrotide.schemas import RAW_TABLES
from macrotide.storage.upserts import VERSION_COLUMN
from macrotide.storage.warehouse import Warehouse
from tests.builders import bar, frame
from tests.comparison import assert_same_rows, run_sql_definition


@pytest.fixture
def run(warehouse, awkward_folder):
    def run_command(command: str) -> int:
        args = [awkward_folder if arg == "FOLDER" else arg for arg in command.split()]
        return main([*args, "--warehouse", warehouse.root])

    return run_command


def test_ingest_build_check_and_report_end_to_end(run, capsys):
    for feed in ("macro", "prices", "constituents"):
        assert run(f"ingest {feed} --input FOLDER") == 0
    assert run("build") == 0
    assert run("check") == 1
    capsys.readouterr()
    assert run("report regimes") == 0
    assert "Real Estate" in capsys.readouterr().out


def test_ingest_filters_by_fetch_date_and_is_idempotent_per_load_id(run, warehouse):
    for _ in range(2):
        run("ingest macro --input FOLDER --fetched-on 2027-01-06 --load-id wednesday")
    assert warehouse.raw_indicators.read().count() == 2


def test_refresh_exit_code_reflects_outcome(run, warehouse, capsys):
    refresh_command = (
        "refresh --input FOLDER --history FOLDER --day 2027-01-06 --retry-delay 0"
    )
    floor_args = "--floor stock_prices=1 --floor economic_indicators=1 --floor index_constituents=1"
    assert run(refresh_command) == 1
    assert run(f"{refresh_command} {floor_args}") == 0
    run("report success-rate")
    assert "62.5%" in capsys.readouterr().out
    run("stream run-health")
    assert warehouse.live_run_health.read().groupBy().sum("attempts").first()[0] == 8


def test_price_backup_restores_into_another_warehouse(spark, run, warehouse, tmp_path):
    target = Warehouse(spark, str(tmp_path / "other"))
    run("ingest prices --input FOLDER")
    run("backup")
    main(["restore", "--warehouse", target.root, "--source", warehouse.root])
    assert_same_rows(target.raw_prices.read(), warehouse.raw_prices.read())


def test_streamed_prices_match_batch_merge(run, warehouse, awkward_folder):
    run("follow --input FOLDER")
    run("stream latest-prices")
    run("merge prices --input FOLDER")
    streamed_df = warehouse.live_prices.read().drop(VERSION_COLUMN)
    assert_same_rows(
        warehouse.current_prices.read().select(streamed_df.columns), streamed_df
    )
    run("compact merged")
    assert_same_rows(
        warehouse.current_prices.read().select(streamed_df.columns), streamed_df
    )
    expected = run_sql_definition(awkward_folder, "ingest_price_history")
    assert_same_rows(warehouse.raw_prices.read(), expected)


def test_analyze_respects_calendar_end(run, capsys):
    run("analyze sector_returns_by_year --history FOLDER")
    assert "|2031|" not in capsys.readouterr().out
    run("analyze sector_returns_by_year --history FOLDER --calendar-end 2040-01-01")
    assert "|2031|" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["count", "analyze table_row_counts"])
def test_row_counts_do_not_require_history(spark, run, warehouse, tmp_path, command):
    warehouse.raw_prices.append(frame(spark, "stock_prices", bar("A", "2024-01-02")))
    assert run(f"{command} --output {tmp_path / 'counts'}") == 0
    counts = dict(spark.read.parquet(str(tmp_path / "counts")).collect())
    assert [counts[name] for name in RAW_TABLES] == [0, 1, 0]


def test_calendar_extension_persists_across_commands(run, capsys):
    run("extend --history FOLDER --last-day 2039-12-31")
    assert capsys.readouterr().out.startswith("0 fact rows lie outside")
    run("analyze sector_returns_by_year --history FOLDER")
    assert "|2031|" in capsys.readouterr().out


def test_query_writes_full_result(spark, awkward_folder, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "dim_tickers", "--input", awkward_folder, "--output", output])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output), run_sql_definition(awkward_folder, "dim_tickers")
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())
