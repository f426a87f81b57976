"""Progress metadata, committed with the fact table, that tracks the inputs it was built from."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.models.market import Market
from macrotide.storage.warehouse import Warehouse

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class RawExtent:
    """A snapshot of the append-only raw tables: history, loads and an optional ingestion cutoff.

    It is derived from directory listings alone. ``history`` holds the file count and byte size
    of the price history, which are used to detect changes to it.
    """

    loads: dict[str, list[str]]
    history: list[int] | None
    through_micros: int | None

    @classmethod
    def of(cls, warehouse: Warehouse, up_to: datetime | None = None) -> "RawExtent":
        """Return the extent of all loads, optionally limited to rows ingested through ``up_to``."""
        return cls(
            {name: table.load_ids() for name, table in warehouse.appended.items()},
            warehouse.price_sources()["history"],
            up_to and (up_to.astimezone(UTC) - EPOCH) // timedelta(microseconds=1),
        )

    def market(self, warehouse: Warehouse) -> Market:
        """Return the market models for this extent and the current constituents."""

        def read_raw(name: str) -> DataFrame:
            if name in self.loads:
                return self._until_cut(warehouse.loaded(name, self.loads[name]))
            return warehouse.table(name)

        return Market(warehouse.spark, read_raw, warehouse.calendar_end)

    def includes(self, previous: "RawExtent") -> bool:
        """Return whether this extent contains every bar in ``previous``."""
        cutoff = self.through_micros
        previous_cutoff = previous.through_micros
        return (
            self.history == previous.history
            and set(self.loads["stock_prices"]) >= set(previous.loads["stock_prices"])
            and (
                cutoff is None
                or (previous_cutoff is not None and cutoff >= previous_cutoff)
            )
        )

    def bars_since(self, previous: "RawExtent", warehouse: Warehouse) -> DataFrame:
        """Return the raw bars added since an included extent, skipping fully applied loads."""
        applied = previous.loads["stock_prices"]
        bars = warehouse.raw_prices.read(
            sorted(set(self.loads["stock_prices"]) - set(applied))
        )
        if previous.through_micros is not None:
            after_cutoff = F.col("ingested_at") > F.timestamp_micros(
                F.lit(previous.through_micros)
            )
            bars = bars.unionByName(
                warehouse.loaded("stock_prices", applied).filter(after_cutoff)
            )
        return self._until_cut(bars)

    def _until_cut(self, df: DataFrame) -> DataFrame:
        if self.through_micros is None:
            return df
        return df.filter(
            F.col("ingested_at") <= F.timestamp_micros(F.lit(self.through_micros))
        )


def fact_progress(warehouse: Warehouse, extent: RawExtent) -> dict:
    """Return progress metadata for a fact table built from ``extent`` and current dimensions."""
    regimes = warehouse.dim_economic_regime.read().filter(F.col("month").isNotNull())
    return {
        "raw": asdict(extent),
        "companies": asdict(warehouse.dim_tickers.version()),
        "calendar_end": warehouse.calendar_end.isoformat(),
        "regimes": dict(
            regimes.select(F.col("month").cast("string"), "economic_regime").collect()
        ),
    }
