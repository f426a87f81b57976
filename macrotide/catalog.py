"""Registry of built-in queries by name. Each query takes a session and an input directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from macrotide.learning import queries as learning
from macrotide.models import queries as models
from macrotide.plans import queries as plans
from macrotide.quality import queries as quality
from macrotide.reports import queries as reports
from macrotide.research import queries as research
from macrotide.sources import queries as sources
from macrotide.sources.tables import Source
from macrotide.streaming import queries as streaming

Query = Callable[[SparkSession, Source], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Read-only queries. They accept either a warehouse or an input directory.
ANALYSIS_QUERIES = _discover_queries(
    sources, models, quality, reports, research, learning
)

# Demo runs of the batch and streaming jobs, each in a new scratch warehouse.
DEMO_QUERIES = _discover_queries(plans, streaming)

QUERIES = ANALYSIS_QUERIES | DEMO_QUERIES
