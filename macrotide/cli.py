"""Command-line interface. Each command is one Spark application that any scheduler can launch.

The exit status is 1 if a data quality check or a refresh step failed, and 0 otherwise.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.catalog import ANALYSIS_QUERIES, QUERIES
from macrotide.functions.dates import utc_date
from macrotide.models.market import FACT_MODEL
from macrotide.plans import backups, build, incremental, ingest, maintenance
from macrotide.plans.refresh import DailyRefresh
from macrotide.quality.loads import table_row_counts
from macrotide.reports import performance, run_health
from macrotide.rules import CALENDAR_END, FAILURE, MIN_ROW_COUNTS
from macrotide.session import build_session
from macrotide.sources.landing import read_landed
from macrotide.sources.tables import read_table, stream_table
from macrotide.storage.warehouse import Warehouse
from macrotide.streaming import jobs

Arguments = argparse.Namespace

_FACT_REPORTS = {
    "regimes": performance.sector_returns_by_regime,
    "years": performance.sector_returns_by_year,
}
_LOG_REPORTS = {
    "runs": run_health.recent_runs,
    "success-rate": run_health.run_success_rate,
    "incidents": run_health.failure_incidents,
}

# Streaming jobs that read from a raw table, each paired with its source table name.
_RAW_STREAMS = {
    "latest-prices": (jobs.start_latest_prices, "stock_prices"),
    "fact": (jobs.start_fact_append, "stock_prices"),
    "regime-report": (jobs.start_regime_report, "stock_prices"),
    "regimes": (jobs.start_regime_dimension, "economic_indicators"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args = _build_parser().parse_args(argv)
    return args.handler(args) or 0


def _setup(args: Arguments) -> None:
    """Load all feeds into an empty warehouse, build and validate it, and print the main report."""
    _write_or_show(
        build.set_up_from_feeds(_open_warehouse(args), partial(_read_feed, args)), args
    )


def _ingest(args: Arguments) -> None:
    """Back up one feed and load it into its raw table."""
    warehouse = _open_warehouse(args)
    if args.feed == "macro":
        ingested = ingest.ingest_macro(
            warehouse, _read_feed(args, "macro_extracts"), args.load_id
        )
    elif args.feed == "prices":
        ingested = ingest.ingest_prices(
            warehouse, *_read_price_feed(args), args.load_id
        )
    else:
        ingested = ingest.ingest_constituents(
            warehouse, _read_feed(args, "constituent_pages")
        )
    print(f"{args.feed}: {ingested.count()} rows")


def _merge(args: Arguments) -> None:
    """Merge one feed into its current-state table, which is initialized from the raw table."""
    warehouse = _open_warehouse(args)
    if args.feed == "macro":
        incremental.merge_macro_feed(warehouse, _read_feed(args, "macro_extracts"))
    else:
        incremental.merge_price_feed(warehouse, *_read_price_feed(args))


def _refresh(args: Arguments) -> int:
    """Run the five steps of the daily refresh, or resume them after a failure."""
    outcomes = DailyRefresh(
        _open_warehouse(args),
        args.day,
        partial(_read_feed, args),
        floors={**MIN_ROW_COUNTS, **dict(args.floor)},
        retry_delay_seconds=args.retry_delay,
    ).run()
    for outcome in outcomes:
        print(
            outcome.task_name,
            outcome.status,
            outcome.rows_processed,
            outcome.error_message,
        )
    return int(outcomes[-1].status == FAILURE)


def _build(args: Arguments) -> None:
    """Build the dimension and fact tables from the raw tables."""
    if args.incremental:
        incremental.refresh_fact(_open_warehouse(args))
    else:
        build.build_warehouse(_open_warehouse(args)).show(truncate=False)


def _extend_calendar(args: Arguments) -> None:
    """Extend the calendar so that reports include bars up to its new last day."""
    out_of_range_count = incremental.extend_calendar(
        _open_warehouse(args), args.last_day
    )
    print(f"{out_of_range_count} fact rows lie outside the calendar")


def _count_raw_rows(args: Arguments) -> None:
    """Count the rows of the three raw tables."""
    _write_or_show(table_row_counts(_open_warehouse(args).raw_tables()), args)


def _compact(args: Arguments) -> None:
    """Copy the raw history without redundant reloads, or compact the merged tables."""
    if args.tables == "raw":
        _write_or_show(maintenance.compact_raw_history(_open_warehouse(args)), args)
    else:
        maintenance.compact_merged_tables(_open_warehouse(args))


def _check(args: Arguments) -> int:
    """Run the declared data quality checks on the built models and store the results."""
    warehouse = _open_warehouse(args)
    passed = build.check_warehouse(warehouse)
    _write_or_show(
        warehouse.quality_results.read().orderBy("passed", "model", "column_name"), args
    )
    return int(not passed)


def _report(args: Arguments) -> None:
    """Generate a report from the stored fact table, the audit log or the backup directories."""
    warehouse = _open_warehouse(args)
    if args.name in _FACT_REPORTS:
        build.report_calendar_overrun(warehouse)
        report = _FACT_REPORTS[args.name](build.read_model(warehouse, FACT_MODEL))
    elif args.name in _LOG_REPORTS:
        report = _LOG_REPORTS[args.name](warehouse.run_logs.read())
    else:
        report = backups.check_backups(warehouse).orderBy(F.desc("run_date"), "feed")
    _write_or_show(report, args)


def _backup(args: Arguments) -> None:
    """Write a full backup of the raw price table under the date of its latest load."""
    backups.back_up_raw_prices(_open_warehouse(args))


def _restore(args: Arguments) -> None:
    """Populate the empty raw price and macro tables from another warehouse's backups."""
    backups.restore_raw_tables(
        Warehouse(build_session(), args.source), _open_warehouse(args)
    )


def _recover(args: Arguments) -> None:
    """Restore another warehouse's backups, reload the constituents and build the models."""
    source = Warehouse(build_session(), args.source)
    maintenance.recover_warehouse(
        source, _open_warehouse(args), _read_feed(args, "constituent_pages")
    )


def _stream(args: Arguments) -> None:
    """Run a streaming job on all available data, or with --every until it is stopped."""
    warehouse = _open_warehouse(args)
    if args.job in _RAW_STREAMS:
        start_job, table = _RAW_STREAMS[args.job]
        query = start_job(warehouse, warehouse.stream_raw(table), args.every)
    else:
        logs = warehouse.run_logs.stream()
        query = jobs.start_run_health(
            warehouse, logs, args.every, args.state_partitions
        )
    query.awaitTermination()


def _stream_price_downloads(args: Arguments) -> None:
    """Stream price downloads from an input directory, backing up and loading each exactly once."""
    warehouse = _open_warehouse(args)
    extracts = stream_table(warehouse.spark, args.input, "price_extracts")
    universe = read_table(warehouse.spark, args.input, "symbol_universe")
    jobs.start_price_ingest(
        warehouse, extracts, universe, args.every
    ).awaitTermination()


def _materialize_latest_prices(args: Arguments) -> None:
    """Materialize each bar's latest version, so analyses need not deduplicate raw prices again."""
    incremental.materialize_latest_bars(_open_warehouse(args))


def _analyze(args: Arguments) -> None:
    """Run a built-in model, audit or analysis on the raw tables of the warehouse."""
    warehouse = _open_warehouse(args)
    _write_or_show(ANALYSIS_QUERIES[args.name](warehouse.spark, warehouse), args)


def _query(args: Arguments) -> None:
    """Run a built-in query on the tables in an input directory."""
    _write_or_show(QUERIES[args.name](build_session(), args.input), args)


def _list_queries(_: Arguments) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.history, args.calendar_end)


def _read_feed(args: Arguments, name: str) -> DataFrame:
    reader, feed_dir = (
        (read_landed, args.landing) if args.landing else (read_table, args.input)
    )
    df = reader(build_session(), feed_dir, name)
    if args.fetched_on and name in ("macro_extracts", "price_extracts"):
        return df.filter(utc_date(F.col("fetched_at")) == args.fetched_on)
    return df


def _read_price_feed(args: Arguments) -> tuple[DataFrame, DataFrame]:
    return _read_feed(args, "price_extracts"), _read_feed(args, "symbol_universe")


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _parse_min_rows(text: str) -> tuple[str, int]:
    table, _, min_rows = text.partition("=")
    if table not in MIN_ROW_COUNTS or not min_rows.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected TABLE=ROWS with one of {', '.join(MIN_ROW_COUNTS)}"
        )
    return table, int(min_rows)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    warehouse_opts, feed_opts, output_opts, trigger_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--history", help="input folder with raw tables loaded before it existed"
    )
    warehouse_opts.add_argument(
        "--calendar-end",
        type=date.fromisoformat,
        help=f"first day that the reports leave out (default: as last built, or {CALENDAR_END})",
    )
    source_group = feed_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder that holds the feeds as Parquet tables"
    )
    source_group.add_argument(
        "--landing", help="folder that holds the feeds as downloaded files"
    )
    feed_opts.add_argument(
        "--fetched-on",
        type=date.fromisoformat,
        help="take only the macro and price downloads of this UTC day",
    )
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--show", type=int, default=250, help="rows to print without --output"
    )
    trigger_opts.add_argument(
        "--every", help="time between batches, such as '1 minute'"
    )
    return warehouse_opts, feed_opts, output_opts, trigger_opts


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="macrotide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse_opts, feed_opts, output_opts, trigger_opts = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    add_command("setup", _setup, warehouse_opts, feed_opts, output_opts)

    add_arg = add_command("ingest", _ingest, warehouse_opts, feed_opts)
    add_arg("feed", choices=["macro", "prices", "constituents"])
    add_arg(
        "--load-id",
        help="a name under which the load is applied once, however often it runs",
    )

    add_arg = add_command("merge", _merge, warehouse_opts, feed_opts)
    add_arg("feed", choices=["macro", "prices"])

    add_arg = add_command("refresh", _refresh, warehouse_opts, feed_opts)
    add_arg(
        "--day",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="UTC run day",
    )
    add_arg(
        "--floor",
        type=_parse_min_rows,
        action="append",
        default=[],
        metavar="TABLE=ROWS",
    )
    add_arg(
        "--retry-delay",
        type=float,
        default=DailyRefresh.retry_delay_seconds,
        help="seconds",
    )

    add_arg = add_command("build", _build, warehouse_opts)
    add_arg(
        "--incremental",
        action="store_true",
        help="apply only the loads since the last time",
    )

    add_arg = add_command("extend", _extend_calendar, warehouse_opts)
    add_arg(
        "--last-day", type=date.fromisoformat, required=True, help="its new last day"
    )

    add_command("count", _count_raw_rows, warehouse_opts, output_opts)

    add_arg = add_command("compact", _compact, warehouse_opts, output_opts)
    add_arg("tables", choices=["raw", "merged"])

    add_command("check", _check, warehouse_opts, output_opts)

    add_arg = add_command("report", _report, warehouse_opts, output_opts)
    add_arg("name", choices=[*_FACT_REPORTS, *_LOG_REPORTS, "backups"])

    add_command("backup", _backup, warehouse_opts)

    for add_arg in add_command("restore", _restore, warehouse_opts), add_command(
        "recover", _recover, warehouse_opts, feed_opts
    ):
        add_arg(
            "--source",
            required=True,
            help="root folder of the warehouse that has the backups",
        )

    add_arg = add_command("stream", _stream, warehouse_opts, trigger_opts)
    add_arg("job", choices=[*_RAW_STREAMS, "run-health"])
    add_arg(
        "--state-partitions",
        type=int,
        default=jobs.RUN_ID_PARTITIONS,
        help="of run-health",
    )

    add_arg = add_command(
        "follow", _stream_price_downloads, warehouse_opts, trigger_opts
    )
    add_arg(
        "--input", required=True, help="folder that holds the feeds as Parquet tables"
    )

    add_command("prepare", _materialize_latest_prices, warehouse_opts)

    add_arg = add_command("analyze", _analyze, warehouse_opts, output_opts)
    add_arg(
        "name", choices=ANALYSIS_QUERIES, metavar="NAME", help="see the command 'list'"
    )

    add_arg = add_command("query", _query, output_opts)
    add_arg("name", choices=QUERIES, metavar="NAME", help="see the command 'list'")
    add_arg("--input", required=True, help="folder that holds the tables")

    add_command("list", _list_queries)
    return parser
