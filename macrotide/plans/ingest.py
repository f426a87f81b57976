"""Ingestion of the three landed feeds into the raw tables.

Macro data and prices are appended, so loading the same extracts twice duplicates their rows. Pass a
``load_id`` to make a load idempotent and safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.operators.frames import cached
from macrotide.plans.backups import back_up_macro
from macrotide.sources.constituent_feed import current_members
from macrotide.sources.macro_feed import macro_observations
from macrotide.sources.price_feed import accepted_bars, validate_lines, rejected_lines
from macrotide.storage.loads import new_load_id
from macrotide.storage.warehouse import Warehouse


class EmptyFeedError(RuntimeError):
    """Raised when a feed that overwrites its table has no valid rows."""


def ingest_macro(
    warehouse: Warehouse, extracts: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Back up the macro extracts, append their observations, and return the appended rows."""
    back_up_macro(warehouse, extracts)
    return warehouse.raw_indicators.append(macro_observations(extracts), load_id)


def ingest_prices(
    warehouse: Warehouse,
    extracts: DataFrame,
    universe: DataFrame,
    load_id: str | None = None,
) -> DataFrame:
    """Back up the universe's bars by UTC fetch date, append them, and return the appended rows.

    Rejected records are written to the quarantine table under the same load ID.
    """
    load_id = load_id or new_load_id()
    if not warehouse.price_backups.has_load(load_id):
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("line"))
        with cached(
            validate_lines(extracts, universe).withColumn("line", rejected_text)
        ) as lines:
            parts = warehouse.price_backups.write_daily(accepted_bars(lines))
            warehouse.price_rejects.append(rejected_lines(lines), load_id)
            warehouse.raw_prices.append(accepted_bars(lines), load_id)
            warehouse.price_backups.record_load(load_id, parts)
    return warehouse.raw_prices.read([load_id])


def ingest_constituents(
    warehouse: Warehouse, pages: DataFrame, allow_empty: bool = False
) -> DataFrame:
    """Overwrite the raw constituents with the members on the latest pages, and return the table.

    The existing table is preserved if the load fails, or if it is empty without ``allow_empty``.
    """
    with cached(current_members(pages)) as members:
        if not allow_empty and members.count() == 0:
            raise EmptyFeedError("no saved page has a usable table of members")
        warehouse.raw_constituents.replace(members)
    return warehouse.raw_constituents.read()


def ingest_first_constituents(warehouse: Warehouse, pages: DataFrame) -> None:
    """Load the constituents only if the warehouse has none yet."""
    if warehouse.table("index_constituents").isEmpty():
        ingest_constituents(warehouse, pages, allow_empty=True)
