"""Declarative data quality checks, evaluated in a single scan per model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.operators.frames import union_all

ModelReader = Callable[[str], DataFrame]

# A model may be pre-aggregated, with two extra columns: the number of source rows that each row
# represents, and whether its unique-key values are known to have no duplicates.
ROWS, ALONE = "_rows", "_alone"


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of one model.

    A value fails when more than ``tolerated`` of its rows match the ``suspect`` predicate.
    Failures are counted as rows if ``counts_rows`` is set, and as distinct values otherwise.
    """

    model: str
    column: str

    name: ClassVar[str]
    counts_rows: ClassVar[bool] = False
    tolerated: ClassVar[int] = 0

    def suspect(self) -> Column:
        """Return a predicate matching the rows that may violate the check."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls."""

    name = "not_null"
    counts_rows = True

    def suspect(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate non-null values."""

    name = "unique"
    tolerated = 1

    def suspect(self) -> Column:
        return ~F.col(ALONE) & F.col(self.column).isNotNull()


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every non-null value is in ``values``."""

    values: tuple[str, ...]

    name = "accepted_values"

    def suspect(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null value must exist in the parent column."""

    parent_model: str
    parent_column: str

    name = "relationships"
    counts_rows = True

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull()


def evaluate_checks(read_model: ModelReader, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count. All checks run even if some fail."""
    violations = _count_violations(read_model, checks)
    failures = F.when(
        _check_attribute(checks, "counts_rows"), F.col("occurrences")
    ).otherwise(1)
    zero_counts = violations.sparkSession.range(0, len(checks), numPartitions=1).select(
        F.col("id").cast("int").alias("check_no"), F.lit(0).alias("failures")
    )
    return (
        violations.select("check_no", failures.alias("failures"))
        .unionByName(zero_counts)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
        .select(
            _check_attribute(checks, "model").alias("model"),
            _check_attribute(checks, "column").alias("column_name"),
            _check_attribute(checks, "name").alias("check_name"),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def failing_values(read_model: ModelReader, checks: Sequence[Check]) -> DataFrame:
    """Return the values that fail ``Unique`` or ``AcceptedValues`` checks, with their counts."""
    return _count_violations(read_model, checks).select(
        _check_attribute(checks, "model").alias("model"),
        _check_attribute(checks, "column").alias("column_name"),
        "failing_value",
        "occurrences",
    )


def failing_rows(df: DataFrame, checks: Sequence[NotNull]) -> DataFrame:
    """Return each row once per check that it fails, with the failing ``column_name``."""
    failed_columns = [F.when(check.suspect(), check.column) for check in checks]
    return (
        df.filter(F.coalesce(*failed_columns).isNotNull())
        .select(F.explode(F.array(*failed_columns)).alias("column_name"), "*")
        .filter(F.col("column_name").isNotNull())
    )


def _count_violations(read_model: ModelReader, checks: Sequence[Check]) -> DataFrame:
    """Count the ``occurrences`` of each failing value, using a single shuffle for all checks.

    Rows are partially aggregated by value before the shuffle. The parent keys of a
    ``Relationship`` are unioned into the same shuffle and mark matching child values as valid.
    """
    models = dict.fromkeys(check.model for check in checks)
    candidates = [
        _candidate_violations(read_model(model), model, checks) for model in models
    ]
    parent_keys = [
        read_model(check.parent_model).select(
            F.lit(check_no).alias("check_no"),
            F.col(check.parent_column).cast("string").alias("failing_value"),
            F.lit(0).alias(ROWS),
            F.lit(True).alias("excused"),
        )
        for check_no, check in enumerate(checks)
        if isinstance(check, Relationship)
    ]
    return (
        union_all(candidates + parent_keys)
        .groupBy("check_no", "failing_value")
        .agg(F.sum(ROWS).alias("occurrences"), F.bool_or("excused").alias("excused"))
        .filter(
            ~F.col("excused")
            & (F.col("occurrences") > _check_attribute(checks, "tolerated"))
        )
    )


def _candidate_violations(
    df: DataFrame, model: str, checks: Sequence[Check]
) -> DataFrame:
    if ROWS not in df.columns:
        df = df.withColumns({ROWS: F.lit(1), ALONE: F.lit(False)})
    entries = []
    for check_no, check in enumerate(checks):
        if check.model == model:
            value = F.col(check.column).cast("string").alias("failing_value")
            entry = F.struct(F.lit(check_no).alias("check_no"), value)
            entries.append(F.when(check.suspect(), entry))
    exploded = df.select(
        F.inline(F.array(*entries)), ROWS, F.lit(False).alias("excused")
    )
    return exploded.filter(F.col("check_no").isNotNull())


def _check_attribute(checks: Sequence[Check], attribute: str) -> Column:
    """Look up an attribute of the check indexed by the ``check_no`` column."""
    return F.get(
        F.lit([getattr(check, attribute) for check in checks]), F.col("check_no")
    )
