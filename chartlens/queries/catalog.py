"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chartlens.queries import (
    estimates,
    jobs,
    learning,
    live,
    marts,
    panels,
    quality,
    scouting,
    streams,
)

QUERY_MODULES = (
    marts,
    jobs,
    panels,
    live,
    streams,
    quality,
    scouting,
    estimates,
    learning,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
