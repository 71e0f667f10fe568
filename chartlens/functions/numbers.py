"""Parse, clip and round numeric values. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, as_column

# Decimal numbers only. Spark's cast alone would also accept "NaN", "Infinity" and "1d".
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

TIE_DECIMALS = 9


def _apply_bounds(value: Column, low: float | None, high: float | None) -> Column:
    if low is not None:
        value = F.greatest(F.lit(float(low)), value)
    return value if high is None else F.least(F.lit(float(high)), value)


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to a range. Unlike a bare ``greatest`` or ``least``, this preserves nulls."""
    value = as_column(value)
    return F.when(value.isNotNull(), _apply_bounds(value, low, high))


def clean_numeric(
    text: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Parse a string as a finite double, clipped to any given bounds; null if it is invalid."""
    text = as_column(text)
    parsed = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_PATTERN) & (F.abs(parsed) < math.inf),
        _apply_bounds(parsed, low, high),
    )


def is_corrupt(text: ColumnOrName) -> Column:
    """Check whether a non-null, non-empty string fails to parse as a number."""
    return F.isnotnull(text) & (as_column(text) != "") & F.isnull(clean_numeric(text))


def round_to(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even. Adding zero normalizes -0.0 to 0.0."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale + 0.0


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round off floating-point error so that mathematically equal values compare equal."""
    return round_to(value, TIE_DECIMALS)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator, denominator) * 100


def sum_of_rounded(value: ColumnOrName, decimals: int) -> Column:
    """Sum fixed-precision values as scaled integers, so the result is independent of row order."""
    scale = 10.0**decimals
    return F.sum(F.rint(as_column(value) * scale)) / scale


def entropy_term(share: Column, smoothing: float = 0.0) -> Column:
    """Return one category's contribution to Shannon entropy, given its positive share."""
    return 0.0 - share * F.log(share + smoothing)
