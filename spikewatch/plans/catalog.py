"""Discovery of the named queries for the CLI and notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spikewatch.plans import (
    calibration,
    estimates,
    history,
    ingestion,
    learned,
    monitoring,
    patterns,
    planning,
    quality,
    reporting,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    monitoring,
    ingestion,
    warehouse,
    quality,
    planning,
    reporting,
    history,
    calibration,
    patterns,
    estimates,
    learned,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
