"""Health metrics for the daily refresh, computed from its audit log.

Each log row is one task attempt. Rows with the same ``run_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import month_start, utc_hour
from macrotide.functions.labels import percent_label
from macrotide.functions.numeric import finite_or_null
from macrotide.operators.quantiles import exact_quantiles
from macrotide.operators.sequences import with_nearest_value
from macrotide.rules import FAILURE, SUCCESS

RECENT_ROWS = 50

# The initial attempt plus two retries.
_ALERT_FAILURE_THRESHOLD = 3
_MICROS_PER_SECOND = 1e6


def recent_runs(logs: DataFrame, count: int = RECENT_ROWS) -> DataFrame:
    """Return the latest task runs, newest first."""
    return _latest(logs, count).select(
        "run_date",
        "task_name",
        "status",
        "rows_processed",
        "error_message",
        F.round(finite_or_null(F.col("duration_seconds")), 2).alias("duration_seconds"),
    )


def run_success_rate(logs: DataFrame, count: int = RECENT_ROWS) -> DataFrame:
    """Compute the success rate of ``recent_runs``. An empty log yields no rows."""
    return (
        _latest(logs, count)
        .agg(F.count("*").alias("runs"), _count_status(SUCCESS).alias("successes"))
        .filter(F.col("runs") > 0)
        .withColumn("success_rate", F.try_divide("successes", "runs") * 100)
        .withColumn("success_label", percent_label(F.col("success_rate")))
    )


def task_health_by_month(logs: DataFrame) -> DataFrame:
    """Report each task's monthly success rate and exact duration quantiles of successful runs."""
    keys = ["month_start", "task_name"]
    succeeded = F.col("status") == SUCCESS
    attempts = logs.select(
        "run_id",
        month_start("run_date").alias("month_start"),
        "task_name",
        "status",
        F.when(succeeded, F.col("rows_processed")).alias("rows_processed"),
        F.when(succeeded, finite_or_null(F.col("duration_seconds"))).alias("seconds"),
    ).distinct()
    totals = attempts.groupBy(*keys).agg(
        *_outcome_counts(),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).alias("rows_processed")
    )
    durations = exact_quantiles(
        attempts, keys, "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95}
    )
    return totals.join(durations, keys, "left")


def hourly_run_health(logs: DataFrame) -> DataFrame:
    """Count outcomes per task and UTC hour, setting ``alert`` at three or more failures.

    ``logs`` may be a stream. Duplicates can arrive arbitrarily late, so there is no watermark.
    """
    attempts = logs.select(
        "run_id",
        utc_hour(F.col("logged_at")).alias("window_start"),
        "task_name",
        "status",
    )
    return (
        attempts.dropDuplicates(["run_id"])
        .groupBy("window_start", "task_name")
        .agg(*_outcome_counts())
        .withColumn("alert", F.col("failures") >= _ALERT_FAILURE_THRESHOLD)
    )


def failure_incidents(logs: DataFrame) -> DataFrame:
    """Group each task's consecutive failures into incidents, with time to recovery.

    Failures belong to one incident if they share the same next success. The log has only a few
    distinct tasks, so that success is looked up in chunks, not in one window partition per task.
    """
    failed = F.col("status") == FAILURE
    sort_keys = ["logged_at", "run_id"]
    outcomes = (
        logs.filter(F.col("status").isin(SUCCESS, FAILURE))
        .withColumn("error", F.when(failed, F.col("error_message")))
        .select("task_name", *sort_keys, "status", "error")
        .distinct()
    )
    with_recovery = with_nearest_value(
        outcomes,
        "recovery",
        F.when(~failed, F.struct(*sort_keys)),
        keys=["task_name"],
        order=sort_keys,
        later=True,
    )
    downtime_micros = F.unix_micros("recovery.logged_at") - F.unix_micros(
        "first.logged_at"
    )
    return (
        with_recovery.filter(failed)
        .groupBy("task_name", "recovery")
        .agg(
            F.min(F.struct(*sort_keys, "error")).alias("first"),
            F.count("*").alias("failures"),
        )
        .select(
            "task_name",
            F.col("first.run_id").alias("first_run_id"),
            F.col("first.logged_at").alias("started_at"),
            F.coalesce("first.error", F.lit("")).alias("first_error"),
            "failures",
            F.col("recovery.logged_at").alias("recovered_at"),
            (downtime_micros / _MICROS_PER_SECOND).alias("recovery_seconds"),
        )
    )


def _latest(logs: DataFrame, count: int) -> DataFrame:
    return logs.orderBy(F.desc("logged_at"), "run_id").limit(count)


def _count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def _outcome_counts() -> list[Column]:
    return [
        F.count("*").alias("attempts"),
        _count_status(SUCCESS).alias("successes"),
        _count_status(FAILURE).alias("failures"),
        (_count_status(SUCCESS) / F.count("*") * 100).alias("success_rate"),
    ]
