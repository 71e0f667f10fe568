"""Date and time slot expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, as_column

# Strict yyyy-mm-dd. Spark's cast alone would also accept "2019", "2019-1-5" and trailing text.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS

# Live feeds are compared in 15-minute windows.
SLOT_MINUTES = 15
# A chart is expected to arrive the day after its chart date.
LATE_THRESHOLD_DAYS = 1


def parse_chart_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-mm-dd string, returning null if it is not a valid calendar date."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def _floor_micros(timestamp: ColumnOrName, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_micros(timestamp, DAY_MICROS) / DAY_MICROS).cast("int")
    )


def slot_start(timestamp: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Round a timestamp down to a multiple of ``minutes``."""
    return F.timestamp_micros(_floor_micros(timestamp, minutes * MINUTE_MICROS))


def date_in(column_name: str, dates: Collection[date]) -> Column:
    """Build an IN predicate on a date column that can be pushed down to the scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{column_name} IN ({date_literals})") if dates else F.lit(False)
