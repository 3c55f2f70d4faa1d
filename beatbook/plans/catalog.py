"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans import (
    classifiers,
    evaluation,
    features,
    ingest,
    patterns,
    places,
    reports,
    streams,
    upkeep,
)

QUERY_MODULES = (
    ingest,
    reports,
    places,
    patterns,
    features,
    classifiers,
    evaluation,
    upkeep,
    streams,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
