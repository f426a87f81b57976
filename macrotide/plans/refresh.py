"""The daily refresh: load the day's macro data and index constituents, then verify the result."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import utc_date
from macrotide.operators.frames import literal_frame
from macrotide.plans.ingest import ingest_constituents, ingest_macro
from macrotide.quality.loads import check_min_rows
from macrotide.rules import FAILURE, POLICY_RATE, MIN_ROW_COUNTS, SKIPPED, SUCCESS
from macrotide.schemas import BIGINT, DOUBLE, STRING, columns
from macrotide.storage.loads import new_load_id
from macrotide.storage.warehouse import Warehouse

_logger = logging.getLogger(__name__)


class PreconditionError(RuntimeError):
    """Raised when the warehouse is missing data that a step requires."""


class StepOutcome(NamedTuple):
    """The result of a step's most recent attempt."""

    step: int
    task_name: str
    status: str
    rows_processed: int = 0
    error_message: str = ""
    duration_seconds: float = 0.0


STEP_OUTCOMES = columns(
    step=BIGINT,
    task_name=STRING,
    status=STRING,
    rows_processed=BIGINT,
    error_message=STRING,
    duration_seconds=DOUBLE,
)


def last_fetch_day(extracts: DataFrame) -> date | None:
    """Return the UTC fetch date of the latest extract, or None if there is none."""
    return extracts.select(utc_date(F.max("fetched_at"))).first()[0]


def append_run_log(warehouse: Warehouse, run_day: date, outcome: StepOutcome) -> None:
    """Append an attempt to the audit log under its run day, with a new ID and a UTC timestamp."""
    now = F.current_timestamp()
    log_entry = literal_frame(
        warehouse.spark, [outcome._asdict()], STEP_OUTCOMES
    ).withColumns({"run_id": F.uuid(), "run_date": utc_date(now), "logged_at": now})
    warehouse.run_logs.append(log_entry, load_id=f"{run_day}-{new_load_id()}")


@dataclass(frozen=True)
class DailyRefresh:
    """A five-step job that refreshes a warehouse for one run day.

    Every attempt is appended to the audit log under the run day. That log is the job's only
    state: rerunning the same day, from any process, skips the steps that already succeeded.
    ``read_feed`` reads a landed feed by name on each attempt, so retries see late-arriving files.
    """

    warehouse: Warehouse
    run_day: date
    read_feed: Callable[[str], DataFrame]
    floors: Mapping[str, int] = field(default_factory=MIN_ROW_COUNTS.copy)
    retries: int = 2
    retry_delay_seconds: float = 300

    def run(self) -> list[StepOutcome]:
        """Run all steps, stopping if one exhausts its retries. Errors are returned, not raised."""
        return list(self.step_by_step())

    def step_by_step(self) -> Iterator[StepOutcome]:
        """Like ``run``, but execute lazily and yield each step's outcome."""
        # The keys are the task names recorded in the audit log.
        steps = {
            "ingest_fred": self._load_macro,
            "ingest_stocks": self._count_prices,
            "ingest_sp500": self._load_constituents,
            "check_gcs_sensor": self._find_backup,
            "verify_bq_counts": self._count_all,
        }
        completed_tasks = self._finished_tasks()
        for step, (task_name, action) in enumerate(steps.items(), start=1):
            if task_name in completed_tasks:
                yield StepOutcome(step, task_name, SKIPPED)
                continue
            outcome = self._attempt(step, task_name, action)
            for _ in range(self.retries):
                if outcome.status == FAILURE:
                    time.sleep(self.retry_delay_seconds)
                    outcome = self._attempt(step, task_name, action)
            yield outcome
            if outcome.status == FAILURE:
                return

    def _load_macro(self) -> int:
        extracts = self.read_feed("macro_extracts")
        daily_extracts = extracts.filter(utc_date(F.col("fetched_at")) == self.run_day)
        return ingest_macro(
            self.warehouse, daily_extracts, load_id=f"daily-{self.run_day}"
        ).count()

    def _count_prices(self) -> int:
        """Validate and return the price row count. Prices are loaded by a separate job."""
        return self._require_floors(
            {"stock_prices": self.warehouse.table("stock_prices")}
        )

    def _load_constituents(self) -> int:
        return ingest_constituents(
            self.warehouse, self.read_feed("constituent_pages")
        ).count()

    def _find_backup(self) -> None:
        backups = self.warehouse.macro_backups
        if not backups.holds(series_id=POLICY_RATE, snapshot_date=self.run_day):
            raise PreconditionError(
                f"there is no {POLICY_RATE} backup for {self.run_day}"
            )

    def _count_all(self) -> None:
        self._require_floors(self.warehouse.raw_tables())

    def _require_floors(self, tables: Mapping[str, DataFrame]) -> int:
        counts = check_min_rows(tables, self.floors).collect()
        errors = [
            f"{row.table_name} holds {row.row_count} rows, below its floor of {row.min_rows}"
            for row in counts
            if not row.passed
        ]
        if errors:
            raise PreconditionError("; ".join(errors))
        return sum(row.row_count for row in counts)

    def _attempt(
        self, step: int, task_name: str, action: Callable[[], int | None]
    ) -> StepOutcome:
        start = time.monotonic()
        try:
            status, row_count, message = SUCCESS, action() or 0, ""
        except Exception as error:
            _logger.warning("%s failed for %s: %s", task_name, self.run_day, error)
            status, row_count, message = FAILURE, 0, f"{type(error).__name__}: {error}"
        outcome = StepOutcome(
            step, task_name, status, row_count, message, time.monotonic() - start
        )
        append_run_log(self.warehouse, self.run_day, outcome)
        return outcome

    def _finished_tasks(self) -> set[str]:
        attempts = self.warehouse.run_logs.read_loads(f"{self.run_day}-")
        succeeded = attempts.filter(F.col("status") == SUCCESS).select("task_name")
        return {row.task_name for row in succeeded.collect()}
