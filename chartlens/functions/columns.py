"""Helpers for building Column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested list or dict as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reuses it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def index_range(count: Column | int) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1. ``count`` must be at least 1."""
    return F.sequence(F.lit(0), F.lit(count) - 1)


def map_codes(
    code: ColumnOrName, mapping: Mapping[str, str | None], default: Column | None = None
) -> Column:
    """Look up a code in ``mapping``, returning ``default`` for missing keys and null values."""
    mapped = F.try_element_at(
        nested_literal(dict(mapping), "map<string, string>"), code
    )
    return mapped if default is None else F.coalesce(mapped, default)
