"""Helpers for running NumPy on bounded groups that Spark has already aggregated and shuffled."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import macrotide

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(macrotide)

GroupResult = Mapping[str, Sequence | np.ndarray] | None


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], GroupResult],
    result_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group and return ``keys`` followed by the ``result_schema`` columns.

    ``func`` returns columns of equal length, or None for no rows. NaN is converted to null. Each
    group is loaded into a single task's memory, so the caller must bound its size.
    """
    schema = StructType(
        [*(df.schema[key] for key in keys), *result_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = func(group)
        if result is None:
            return arrow_schema.empty_table()
        columns = {
            name: pa.array(values, arrow_schema.field(name).type, from_pandas=True)
            for name, values in result.items()
        }
        num_rows = len(next(iter(columns.values())))
        columns.update({key: pa.repeat(group[key][0], num_rows) for key in keys})
        return pa.table(columns, schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def pack_series(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collect each key's daily series into one row with ``days`` and ``values`` arrays.

    ``df`` must be unique by key and ``price_date``, so the date range bounds the array size.
    """
    point = F.struct(
        F.unix_date("price_date").alias("days"), F.col(value_col).alias("values")
    )
    # Repartition first: a map-side collect_list would add a sort without reducing shuffle size.
    collected_df = (
        df.repartition(*keys).groupBy(*keys).agg(F.collect_list(point).alias("points"))
    )
    return collected_df.select(*keys, "points.days", "points.values")


def series_matrix(packed: pa.Table, member_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Convert ``pack_series`` output to sorted members and a member-by-day matrix of values.

    Missing values are filled with NaN.
    """
    packed = packed.sort_by(member_col)
    days = packed["days"].combine_chunks()
    values = packed["values"].combine_chunks()
    unique_days, col_indices = np.unique(days.flatten().to_numpy(), return_inverse=True)
    row_indices = np.repeat(np.arange(len(packed)), days.value_lengths().to_numpy())
    matrix = np.full((len(packed), len(unique_days)), np.nan)
    matrix[row_indices, col_indices] = values.flatten().to_numpy(zero_copy_only=False)
    return packed[member_col].to_numpy(), matrix
