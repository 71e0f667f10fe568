"""Per-slot (15-minute) state for the feed jobs, stored in a table instead of the state store.

Responses are accepted however late they arrive, so a watermark could never evict a slot and
streaming state would grow without bound. These jobs instead hold no state between micro-batches.
Each batch is merged with the stored rows for its slots and reads only the matching day partitions.
The cost of a batch therefore does not grow with the table's history, even for very late data.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartlens.functions.dates import utc_day
from chartlens.runtime.scratch import (
    broadcast_if_small,
    collect_bounded,
    temporary_table,
)
from chartlens.sources.publishing import PartitionedTable
from chartlens.streaming.runner import for_each_batch

SLOT, DAY = "slot_start", "slot_day"


def _with_day_column(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, utc_day(SLOT))


def _get_distinct_slots(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the distinct slots in ``df`` (broadcast if small) and their day partitions."""
    slots = broadcast_if_small(df.select(SLOT).distinct())
    days = collect_bounded(slots.coalesce(1).select(utc_day(SLOT)).distinct(), "days")
    return slots, [str(day) for (day,) in days]


class ChangedSlots(NamedTuple):
    """The ``slots`` changed by a batch, with all their current ``rows`` and partition ``days``."""

    rows: DataFrame
    slots: DataFrame
    days: Sequence[str]

    def restate(self, path: str, results: DataFrame) -> None:
        """Replace all rows for these slots in the table at ``path`` with ``results``."""
        results = _with_day_column(results)
        table = PartitionedTable(results.sparkSession, path, results.schema, DAY)
        table.upsert(results, [SLOT], self.slots, self.days)


def for_each_changed_slot(
    responses: DataFrame,
    select_rows: Callable[[DataFrame], DataFrame],
    on_change: Callable[[ChangedSlots], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query over rows that have a ``response_id`` and a ``slot_start``.

    ``select_rows`` selects the rows to retain for each slot. Applying it to its previous output
    plus new rows must give the same result as applying it to the full input. The selected rows are
    stored in the ``slots`` table. Slots whose selection is unchanged, for example after a duplicate
    or superseded response, are not passed to ``on_change`` again.

    The ``slots`` table is written last, so a batch replayed after an interruption either detects
    the same changes again, or detects none because all of them have already been processed.
    """
    spark = responses.sparkSession
    state_path = f"{output_dir}/slots"

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(spark, select_rows(batch_df)) as incoming_df:
            slots, days = _get_distinct_slots(incoming_df)
            stored_df = PartitionedTable(
                spark, state_path, _with_day_column(incoming_df).schema, DAY
            ).read(days)
            previous_df = stored_df.drop(DAY).join(slots, SLOT, "left_semi")
            with temporary_table(
                spark, select_rows(previous_df.unionByName(incoming_df))
            ) as merged_df:
                slots, days = _get_distinct_slots(
                    merged_df.join(previous_df, "response_id", "left_anti")
                )
                changed = ChangedSlots(
                    merged_df.join(slots, SLOT, "left_semi"), slots, days
                )
                on_change(changed)
                changed.restate(state_path, changed.rows)

    return for_each_batch(
        responses, "append", merge_batch, output_dir, trigger_interval
    )
