"""Row-level reconciliation of a stored table against a recomputed one."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

AGREES = "agrees"
DIFFERS = "differs"
REPEATED = "repeated"
STORED_ONLY = "stored_only"
DERIVED_ONLY = "derived_only"
# Relative tolerance for the floating-point error in sums and means caused by summation order.
TOLERANCE = 1e-9


def _close(a: Column, b: Column, tolerance: float) -> Column:
    abs_diff = F.abs(a - b)
    # Spark orders NaN above infinity, so the first condition excludes both.
    return (abs_diff < math.inf) & (
        abs_diff <= tolerance * F.greatest(F.abs(a), F.abs(b))
    )


def compare_rows(
    stored: DataFrame,
    derived: DataFrame,
    key: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per ``key`` in either table, with ``finding`` and sorted ``differing_columns``.

    Only the columns of ``derived`` are compared: numbers within ``tolerance`` relative to the larger
    magnitude, all other types exactly. Equality is null-safe, including for keys. A duplicate key in
    ``stored`` is reported as ``repeated``; partial aggregation collapses any number of duplicates
    before the single shuffle.
    """
    value_columns = sorted(set(derived.columns) - set(key))
    is_stored = F.col("_stored")
    stored_count = F.count_if(is_stored)
    derived_count = F.count_if(~is_stored)

    def flag_mismatch(name: str) -> Column:
        a, b = (F.max(F.when(side, F.col(name))) for side in (is_stored, ~is_stored))
        is_match = a.eqNullSafe(b)
        if isinstance(derived.schema[name].dataType, NumericType):
            is_match |= _close(a.cast("double"), b.cast("double"), tolerance)
        return F.when(is_match, None).otherwise(name)

    differing_columns = F.array_compact(F.array(*map(flag_mismatch, value_columns)))
    finding = (
        F.when(stored_count > 1, REPEATED)
        .when(derived_count == 0, STORED_ONLY)
        .when(stored_count == 0, DERIVED_ONLY)
        .when(F.size(differing_columns) > 0, DIFFERS)
        .otherwise(AGREES)
    )
    return (
        stored.select(*derived.columns, F.lit(True).alias("_stored"))
        .union(derived.select("*", F.lit(False)))
        .groupBy(*key)
        .agg(finding.alias("finding"), differing_columns.alias("differing_columns"))
        .withColumn(
            "differing_columns",
            F.when(F.col("finding") == DIFFERS, F.col("differing_columns")),
        )
    )
