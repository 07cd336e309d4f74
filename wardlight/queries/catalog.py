"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlight.queries import (
    areas,
    estimates,
    ingest,
    live,
    modelling,
    quality,
    report,
    steps,
    upkeep,
    workload,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    modelling,
    quality,
    report,
    upkeep,
    areas,
    workload,
    estimates,
    live,
    steps,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
