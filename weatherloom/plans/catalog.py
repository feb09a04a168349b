"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weatherloom.plans import (
    climate,
    dashboard,
    estimates,
    landing,
    learning,
    loading,
    quality,
    stations,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
MODULES = (
    dashboard,
    quality,
    stations,
    climate,
    estimates,
    learning,
    landing,
    loading,
    upkeep,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
