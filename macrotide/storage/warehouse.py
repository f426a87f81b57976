"""Table layout of a warehouse under its root directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrotide import schemas
from macrotide.rules import CALENDAR_END
from macrotide.sources.tables import read_table, stream_table
from macrotide.storage.backups import CsvBackup
from macrotide.storage.files import Folder
from macrotide.storage.loads import LoadTable
from macrotide.storage.periods import BarTable
from macrotide.storage.price_backups import PriceBackups
from macrotide.storage.scratch import scratch_path
from macrotide.storage.upserts import VERSION_COLUMN, KeyedTable
from macrotide.storage.versions import VersionedTable

_BAR_KEY = ("ticker", "price_date")


class Warehouse:
    """Provides access to all tables in a warehouse. Creating an instance writes nothing.

    ``history`` is an input directory of raw tables loaded before the warehouse existed. They are
    read in place as the initial contents of the raw tables and are never copied or modified.
    Queries on landed feeds also read from that directory.

    ``calendar_end`` is the exclusive end date of the calendar, and therefore of the reports. Facts
    are partitioned by month from ``monthly_from``, which initially defaults to the start of last
    year. Every build persists both settings, so pass them only to change the stored values.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: str | None = None,
        calendar_end: date | None = None,
        monthly_from: date | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history
        self._settings = Folder(spark, self.path("settings"))
        self._calendar_end = calendar_end
        last_year = date(date.today().year - 1, 1, 1)
        self.monthly_from = monthly_from or self._kept_settings().get(
            "monthly_from", last_year
        )

        self.raw_prices = self._loads("raw/stock_prices", schemas.STOCK_PRICES)
        self.raw_indicators = self._loads(
            "raw/economic_indicators", schemas.ECONOMIC_INDICATORS
        )
        self.raw_constituents = self._versions(
            "raw/index_constituents", schemas.INDEX_CONSTITUENTS
        )
        self.appended = {
            "stock_prices": self.raw_prices,
            "economic_indicators": self.raw_indicators,
        }
        self.compacted = {
            name: self._versions(f"compacted/{name}", schemas.INPUT_TABLES[name])
            for name in self.appended
        }

        self.price_backups = PriceBackups(spark, self.path("backups/prices"))
        self.macro_backups = CsvBackup(
            spark,
            self.path("backups/macro"),
            schemas.ECONOMIC_INDICATORS,
            ["series_id", "snapshot_date"],
        )

        self.run_logs = self._loads("audit/run_logs", schemas.RUN_LOGS)
        self.price_rejects = self._loads("audit/price_rejects", schemas.PRICE_REJECTS)
        self.quality_results = self._versions(
            "audit/quality_results", schemas.QUALITY_RESULTS
        )

        self.dim_tickers = self._versions("marts/dim_tickers", schemas.DIM_TICKERS)
        self.dim_dates = self._versions("marts/dim_dates", schemas.DIM_DATES)
        self.dim_economic_regime = self._versions(
            "marts/dim_economic_regime", schemas.DIM_ECONOMIC_REGIME
        )
        self.fct_stock_performance = BarTable(
            spark,
            self.path("marts/fct_stock_performance"),
            schemas.FCT_STOCK_PERFORMANCE,
            self.monthly_from,
        )

        self.latest_prices = self._keyed(
            "marts/latest_prices", schemas.CURRENT_PRICES, _BAR_KEY
        )
        self.current_prices = self._keyed(
            "marts/current_prices", schemas.MERGED_PRICES, _BAR_KEY
        )
        self.current_indicators = self._versions(
            "marts/current_indicators", schemas.MERGED_INDICATORS
        )
        self.constituent_history = self._versions(
            "marts/constituent_history", schemas.CONSTITUENT_HISTORY
        )
        self.ticker_sketches = self._versions(
            "marts/ticker_sketches", schemas.TICKER_SKETCHES
        )

        # Streaming jobs write to separate tables so that each table has a single writer.
        self.live_facts = self._loads(
            "live/fct_stock_performance", schemas.FCT_STOCK_PERFORMANCE
        )
        self.live_prices = self._keyed(
            "live/current_prices", schemas.CURRENT_PRICES, _BAR_KEY
        )
        self.live_regimes = self._versions(
            "live/dim_economic_regime", schemas.DIM_ECONOMIC_REGIME
        )
        self.live_regime_report = self._versions(
            "live/regime_report", schemas.REGIME_TOTALS
        )
        self.live_run_health = self._keyed(
            "live/run_health", schemas.HOURLY_RUN_HEALTH, ["window_start", "task_name"]
        )

    @classmethod
    def scratch(cls, spark: SparkSession, history: str | None = None) -> "Warehouse":
        """Create a warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"), history)

    @property
    def calendar_end(self) -> date:
        """The exclusive end date of the calendar."""
        return self._calendar_end or self._kept_settings().get(
            "calendar_end", CALENDAR_END
        )

    def keep_settings(self, calendar_end: date | None = None) -> None:
        """Persist the partition layout and the current or given calendar end for all readers."""
        end_date = calendar_end or self.calendar_end
        settings = {"calendar_end": end_date, "monthly_from": self.monthly_from}
        if settings != self._kept_settings():
            name = f"settings-{len(self._settings.names('settings-*')) + 1:06d}.json"
            self._settings.write_json(
                name, {key: day.isoformat() for key, day in settings.items()}
            )
        self._calendar_end = None

    def require_empty(self, but_for: str) -> None:
        """Reject an initial load if the raw tables have loads and none has the ID ``but_for``."""
        load_ids = {
            load_id for table in self.appended.values() for load_id in table.load_ids()
        }
        if load_ids and but_for not in load_ids:
            raise FileExistsError(
                f"the warehouse under {self.root} already holds other loads"
            )

    def path(self, relative_path: str) -> str:
        """Resolve a path against the warehouse root."""
        return f"{self.root}/{relative_path}"

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of an input table. Later loads do not affect the result."""
        if name == "run_logs":
            return self.run_logs.read()
        if name in self.appended:
            return self.loaded(name)
        if name == "index_constituents":
            if self.raw_constituents.version().number or not self.history:
                return self.raw_constituents.read()
        return self._from_history(name)

    def table_names(self) -> list[str]:
        """List the input tables available through ``table``."""
        return (
            list(schemas.INPUT_TABLES)
            if self.history
            else [*schemas.RAW_TABLES, "run_logs"]
        )

    def loaded(self, name: str, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read raw prices or indicators from the history and the given loads (all by default)."""
        loads_df = self.appended[name].read(load_ids)
        return (
            self._from_history(name).unionByName(loads_df) if self.history else loads_df
        )

    def price_sources(self) -> dict:
        """Return the current raw price sources: history file and byte counts, and load IDs."""
        summary = self.history and Folder(self.spark, self.history).summary(
            "stock_prices.parquet"
        )
        return {"history": summary, "loads": self.raw_prices.load_ids()}

    def prepared_bars(self) -> DataFrame | None:
        """Return the materialized latest version of each raw bar, or None if missing or stale."""
        version = self.latest_prices.version()
        if version.number and version.progress == self.price_sources():
            return self.latest_prices.read(version).drop(VERSION_COLUMN)
        return None

    def stream_raw(self, name: str) -> DataFrame:
        """Stream raw prices or indicators from the history and all loads."""
        loads_df = self.appended[name].stream()
        if self.history:
            return stream_table(self.spark, self.history, name).unionByName(loads_df)
        return loads_df

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the three raw tables, keyed by name."""
        return {name: self.table(name) for name in schemas.RAW_TABLES}

    def _kept_settings(self) -> dict[str, date]:
        latest_file = self._settings.last_name("settings-*")
        settings = self._settings.read_json(latest_file) if latest_file else {}
        return {key: date.fromisoformat(day) for key, day in settings.items()}

    def _from_history(self, name: str) -> DataFrame:
        if not self.history:
            raise LookupError(
                f"the warehouse does not keep {name} and has no history folder"
            )
        return read_table(self.spark, self.history, name)

    def _loads(self, name: str, schema: StructType) -> LoadTable:
        return LoadTable(self.spark, self.path(name), schema)

    def _versions(self, name: str, schema: StructType) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema)

    def _keyed(
        self, name: str, schema: StructType, key_columns: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key_columns)
