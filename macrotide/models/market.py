"""Wire together all models built from one set of raw tables."""

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from macrotide.models import bars, dimensions, fact, regimes, staging
from macrotide.rules import CALENDAR_END
from macrotide.sources.tables import Source, TableStore, read_table

STAGING_MODELS = ("stage_indicators", "stage_prices", "stage_constituents")
DIMENSION_MODELS = ("dim_tickers", "dim_dates", "dim_economic_regime")
FACT_MODEL = "fct_stock_performance"


class Market:
    """Exposes the models as lazy DataFrames. A raw table is read only when a model needs it.

    ``read_raw`` loads 'stock_prices', 'economic_indicators' or 'index_constituents' by name.
    ``prepared_bars`` may supply the latest version of each bar, to avoid deduplicating raw prices.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_raw: Callable[[str], DataFrame],
        calendar_end: date = CALENDAR_END,
        prepared_bars: Callable[[], DataFrame | None] = lambda: None,
    ):
        self.spark = spark
        self.read_raw = read_raw
        self.calendar_end = calendar_end
        self.prepared_bars = prepared_bars

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> "Market":
        """Create a ``Market`` over the raw tables in an input folder or a warehouse."""
        if isinstance(source, TableStore):
            return cls(spark, source.table, source.calendar_end, source.prepared_bars)
        return cls(spark, partial(read_table, spark, source))

    def model(self, name: str) -> DataFrame:
        """Return a staging, dimension or fact model by name."""
        if name not in (*STAGING_MODELS, *DIMENSION_MODELS, FACT_MODEL):
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)

    @cached_property
    def stage_indicators(self) -> DataFrame:
        return staging.stage_indicators(self.read_raw("economic_indicators"))

    @cached_property
    def stage_prices(self) -> DataFrame:
        return staging.stage_prices(self.read_raw("stock_prices"))

    @cached_property
    def stage_constituents(self) -> DataFrame:
        return staging.stage_constituents(self.read_raw("index_constituents"))

    @cached_property
    def dim_tickers(self) -> DataFrame:
        return dimensions.dim_tickers(self.stage_constituents)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.spark, end=self.calendar_end)

    @cached_property
    def dim_economic_regime(self) -> DataFrame:
        return regimes.dim_economic_regime(self.stage_indicators)

    @cached_property
    def dated_facts(self) -> DataFrame:
        """The fact table without its company and regime columns."""
        return fact.dated_facts(self.stage_prices, self.dim_dates)

    @cached_property
    def fct_stock_performance(self) -> DataFrame:
        return fact.fct_stock_performance(
            self.stage_prices,
            self.dim_tickers,
            self.dim_dates,
            self.dim_economic_regime,
        )

    @cached_property
    def clean_prices(self) -> DataFrame:
        """All loaded versions of each valid bar, with their ingestion timestamps."""
        return staging.clean_prices(self.read_raw("stock_prices"))

    @cached_property
    def latest_prices(self) -> DataFrame:
        return bars.latest_prices(self.clean_prices)

    @cached_property
    def sessions(self) -> DataFrame:
        """The open and close of each bar's latest version."""
        latest = self.prepared_bars() or bars.latest_sessions(self.clean_prices)
        return latest.select(*bars.BAR_KEY, "open_price", "close_price")

    @cached_property
    def bar_returns(self) -> DataFrame:
        """One full OHLCV bar and its return per ticker and trading day."""
        return bars.with_returns(
            self.prepared_bars() or self.latest_prices, self.calendar_end
        )

    @cached_property
    def returns(self) -> DataFrame:
        """``bar_returns`` without high, low and volume, which are pruned from the scan."""
        return bars.with_returns(self.sessions, self.calendar_end)

    @cached_property
    def sector_returns(self) -> DataFrame:
        """``returns`` with each ticker's sector and sub-industry."""
        return self.with_sectors(self.returns)

    @cached_property
    def regime_returns(self) -> DataFrame:
        """``sector_returns`` with each month's economic regime."""
        return self.with_regimes(self.sector_returns)

    @cached_property
    def current_facts(self) -> DataFrame:
        """Fact returns and labels, deduplicated to the latest version and one listing per bar.

        Bars with a null ticker cannot be identified as duplicates, so they are all kept.
        """
        null_ticker_bars = self.clean_prices.filter("ticker IS NULL").select(
            self.sessions.columns
        )
        current_bars = self.with_sectors(self.sessions).unionByName(
            null_ticker_bars, allowMissingColumns=True
        )
        return self.with_regimes(
            fact.join_calendar(fact.with_session_return(current_bars), self.dim_dates)
        )

    def with_sectors(self, df: DataFrame) -> DataFrame:
        """Add a single sector and sub-industry for each row's ``ticker``."""
        return bars.join_sectors(df, self.stage_constituents)

    def with_regimes(self, df: DataFrame) -> DataFrame:
        """Add the economic regime for each row's ``price_date``."""
        return regimes.join_regimes(df, self.dim_economic_regime, "economic_regime")
