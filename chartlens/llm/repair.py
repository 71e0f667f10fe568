"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

Spark sorts the turns, detects faults and applies the edits. The Python alignment receives no text,
only a role initial and a fault code per turn, and runs once per distinct pattern in a batch.

Conversations of any length are repaired exactly, in parts with a bounded number of turns. Each part
of a long conversation is first aligned between all grammar states. These small summaries are merged
in a tree reduction, and the best path is propagated back down to give each part its entry and exit
states.
"""

import hashlib
import math
from collections.abc import Callable
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from chartlens.llm import alignment
from chartlens.llm.alignment import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    SegmentPath,
)
from chartlens.llm.tasks import to_utf8_bytes
from chartlens.primitives.joins import HotKeys
from chartlens.primitives.ranking import with_row_number
from chartlens.runtime.scratch import materialize, release_inputs

TURNS_PER_PART = 32
PARTS_PER_RUN = 256
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
VALID_TRANSITIONS = ("su", "ua", "au")
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
SEGMENT_PATHS_TYPE = "array<struct<entry int, exit int, cost long, rank int>>"
PLAN_SCHEMA = (
    "cost long, audit string, steps array<struct<edit string, source int, role string>>"
)


def _apply_memoized(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to ``columns``, evaluating it once per distinct row in each batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_hashable(value):
        if isinstance(value, dict):
            return SegmentPath(**value)
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    @F.arrow_udf(spark_type)
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        arguments = (map(to_hashable, array.to_pylist()) for array in arrays)
        return pa.array(list(map(cache(func), *arguments)), arrow_type)

    return apply_to_batch(*columns)


def _role_initial(row: Column) -> Column:
    initial = F.left(row["role"], F.lit(1))
    return F.when(initial.isin(*"sua"), initial).otherwise("?")


def _diagnose_parts(parts: DataFrame) -> DataFrame:
    """Add role initials, fault codes and gap and illegal transition counts for the sorted ``rows``.

    The row preceding each part, ``before``, is included when counting gaps and illegal transitions,
    so the counts are additive across parts.
    """
    messages = F.transform("rows", lambda row: F.struct(row["role"], row["text"]))

    def classify_fault(row: Column, index: Column) -> Column:
        last_char = F.right(F.rtrim(row["text"], F.lit(WHITE_SPACE)), F.lit(1))
        is_duplicate = row["seen"] | (
            F.array_position("said", F.get("said", index)) <= index
        )
        return (
            F.when(~row["text"].rlike(f"[^{WHITE_SPACE}]"), BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(last_char.isin(*SENTENCE_ENDS), SOUND)
            .otherwise(TRUNCATED)
        )

    def is_illegal(row: Column, index: Column) -> Column:
        transition = F.concat(
            _role_initial(F.get("chain", index - 1)), _role_initial(row)
        )
        return (index > 0) & ~transition.isin(*VALID_TRANSITIONS)

    turn_numbers = F.array_distinct(F.array_compact("chain.turn"))
    span = F.array_max(turn_numbers).cast("decimal(20)") - F.array_min(turn_numbers) + 1
    return (
        parts.withColumn(
            "chain", F.array_compact(F.array_prepend("rows", F.col("before")))
        )
        .withColumn("said", messages)
        .select(
            *parts.drop("before").columns,
            F.array_join(F.transform("rows", _role_initial), "").alias("initials"),
            F.array_join(F.transform("rows", classify_fault), "").alias("faults"),
            F.zeroifnull(span - F.size(turn_numbers)).try_cast("long").alias("gaps"),
            F.size(F.filter("chain", is_illegal)).cast("long").alias("illegal"),
        )
    )


def _apply_edits(parts: DataFrame, whole: bool) -> DataFrame:
    """Align diagnosed parts between their ``entry`` and ``exit`` states, and apply the edits."""

    def plan_edits(*pattern) -> tuple:
        best = alignment.align(*pattern)
        return best.cost, best.audit, alignment.apply_alignment(best)

    def build_edited_turn(step: Column) -> Column:
        source = F.get("rows", step["source"])
        return F.struct(
            source["turn"].alias("turn"),
            F.coalesce(step["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
        )

    planned = parts.withColumn(
        "plan",
        _apply_memoized(plan_edits, PLAN_SCHEMA, "initials", "faults", "entry", "exit"),
    )
    return planned.select(
        "key.conv_id",
        F.col("part").cast("long"),
        F.lit(whole).alias("whole"),
        "gaps",
        *(
            F.regexp_count("faults", F.lit(code)).cast("long").alias(name)
            for name, code in FAULTS.items()
        ),
        *["illegal", "plan.cost", "plan.audit"],
        F.transform("plan.steps", build_edited_turn).alias("turns"),
    )


def _turn_struct(seen: Column) -> Column:
    return F.struct("turn", "role", "text", seen.alias("seen"))


def _repair_short_conversations(turns: DataFrame) -> DataFrame:
    parts = turns.groupBy("key").agg(
        F.sort_array(F.collect_list(_turn_struct(F.lit(False)))).alias("rows")
    )
    null_turn = F.lit(None).cast(parts.schema["rows"].dataType.elementType)
    constants = {
        "before": null_turn,
        "part": F.lit(0),
        "entry": F.lit(START),
        "exit": F.lit(END),
    }
    return _apply_edits(_diagnose_parts(parts.withColumns(constants)), whole=True)


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into diagnosed parts and materialize them.

    To avoid skew, no task has to hold an entire conversation or all duplicates of a turn.
    """
    with_row_id = turns.withColumn("copy", F.monotonically_increasing_id())
    numbered = with_row_number(
        with_row_id, ["key"], ["turn", "role", "text", "copy"], "place"
    )
    numbered = numbered.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["key", "role", "digest"]
    duplicates = numbered.groupBy(dedup_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    duplicates = materialize(duplicates.where("count > 1"), "repeated-turns")

    position, part = F.col("place"), F.col("part")
    home_part, next_part = (
        F.expr(f"(place - {offset}) DIV {turns_per_part}") for offset in (1, 0)
    )
    row = _turn_struct(F.coalesce(position > F.col("first"), F.lit(False)))
    # Rows on a part boundary are also replicated to the adjacent part.
    previous_part = F.when(position > 1, F.expr(f"(place - 2) DIV {turns_per_part}"))
    parts = (
        HotKeys(duplicates, dedup_keys)
        .join(numbered, duplicates, dedup_keys, "left")
        .withColumn(
            "part",
            F.explode(F.array_distinct(F.array(previous_part, home_part, next_part))),
        )
        .where(part.isNotNull())
        .groupBy("key", "part")
        .agg(
            F.sort_array(F.collect_list(F.when(home_part == part, row))).alias("rows"),
            F.max(F.when(home_part < part, row)).alias("before"),
            F.bool_and(home_part <= part).alias("is_last"),
        )
    )
    parts = materialize(
        _diagnose_parts(parts.where(F.size("rows") > 0)), "conversation-parts"
    )
    release_inputs(numbered, duplicates)
    return parts


def _resolve_boundary_states(
    segments: DataFrame, max_parts: int, parts_per_run: int
) -> DataFrame:
    """Resolve ``entry`` and ``exit`` per ``key`` and ``part`` from the candidate paths in ``ways``."""
    if max_parts == 1:
        return segments.selectExpr("key", "part", f"{START} AS entry", f"{END} AS exit")
    ordered_paths = F.sort_array(F.collect_list(F.struct("part", "ways")))["ways"]
    runs = segments.groupBy("key", F.expr(f"part DIV {parts_per_run}")).agg(
        ordered_paths
    )
    runs = materialize(runs.toDF("key", "part", "stretches"), "conversation-runs")
    merged = runs.withColumn(
        "ways", _apply_memoized(alignment.chained, SEGMENT_PATHS_TYPE, "stretches")
    )
    run_states = _resolve_boundary_states(
        merged, math.ceil(max_parts / parts_per_run), parts_per_run
    )
    part_states = _apply_memoized(
        alignment.route,
        "array<struct<entry int, exit int>>",
        "stretches",
        "entry",
        "exit",
    )
    return (
        runs.join(run_states, ["key", "part"])
        .select("key", "part", F.posexplode(part_states).alias("offset", "states"))
        .selectExpr("key", f"part * {parts_per_run} + offset AS part", "states.*")
    )


def repair_conversations(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = TURNS_PER_PART,
    parts_per_run: int = PARTS_PER_RUN,
) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and ``part``.

    Each output row has the ``COUNT_COLUMNS``, an ``audit`` string and the repaired ``turns``.
    ``whole`` is true if the part is the only one in its conversation.

    Only the first matching fault of a turn is counted: blank, duplicate (same role and text as an
    earlier turn) or truncated (does not end a sentence). ``gaps`` counts missing turn numbers (null
    on 64-bit overflow) and ``illegal`` counts invalid role transitions between adjacent turns.
    Roles are identified by their initials.

    Keeping a turn costs 0, changing its role 1, deleting it 2, and inserting an empty turn 5. Blank
    and duplicate turns are always deleted, and keeping a truncated turn costs an extra 5. ``audit``
    has one letter per edit; ties in cost are broken by the lexicographically smallest ``audit``.

    Rows are ordered by turn, nulls first, then by role and text; a repeated row is a duplicate. A
    null role or text is treated as empty, and a null ``conv_id`` as a regular id. Texts are
    compared and kept in full. Empty input returns no rows. Other columns are ignored.
    """
    if turns_per_part < 1 or parts_per_run < 2:
        raise ValueError("A part needs a turn, and a run two parts")
    turns = turns.select(
        F.struct(turns[conv_id].alias("conv_id")).alias("key"),
        turns[turn].cast("long").alias("turn"),
        F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text"),
    )
    long_convs = turns.groupBy("key").count().where(F.col("count") > turns_per_part)
    long_convs = materialize(long_convs, "long-conversations")
    if not (max_turns := long_convs.agg(F.max("count")).first()[0]):
        release_inputs(long_convs)
        return _repair_short_conversations(turns)

    hot_keys = HotKeys(long_convs, ["key"])
    parts = _split_into_parts(
        hot_keys.join(turns, long_convs, ["key"], "left_semi"), turns_per_part
    )
    paths = _apply_memoized(
        alignment.crossings, SEGMENT_PATHS_TYPE, "initials", "faults", "is_last"
    )
    max_parts = math.ceil(max_turns / turns_per_part)
    boundary_states = _resolve_boundary_states(
        parts.withColumn("ways", paths), max_parts, parts_per_run
    )
    repaired_short = _repair_short_conversations(
        hot_keys.join(turns, long_convs, ["key"], "left_anti")
    )
    return repaired_short.union(
        _apply_edits(parts.join(boundary_states, ["key", "part"]), whole=False)
    )


def _summarize_conversations(batches, schema: pa.Schema):
    """Yield one summary row per conversation, hashing its parts incrementally.

    The input must be sorted by conversation and part, because the digest depends on order.
    """
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
        counts, audits, digest, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in conv_parts:
            part_counts = (
                math.inf if part[name] is None else part[name] for name in COUNT_COLUMNS
            )
            counts = [total + count for total, count in zip(counts, part_counts)]
            audits.append(part["audit"])
            if part["lines"]:
                digest.update(separator + part["lines"])
                separator = b"\n"
        counts = [count if count < 2**63 else None for count in counts]
        values = [conv_id, *counts, "".join(audits), digest.hexdigest()]
        yield pa.record_batch([[value] for value in values], schema=schema)


def build_repair_report(
    parts: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report the ``COUNT_COLUMNS``, full ``audit`` and ``repaired_sha256`` of each conversation.

    The digest covers the repaired turns formatted as ``role:text`` lines. If ``conversations`` is
    given as a single column of all conversation ids, those with no turns are reported as empty.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    parts = parts.withColumn("lines", to_utf8_bytes(F.array_join(lines, "\n")))
    report_cols = ["conv_id", *COUNT_COLUMNS, "audit"]
    single_part = parts.where("whole").select(
        *report_cols, F.sha2("lines", 256).alias("repaired_sha256")
    )
    schema = single_part.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    report = single_part.union(
        parts.where("NOT whole")
        .select(*report_cols, "part", "lines")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            lambda batches: _summarize_conversations(batches, arrow_schema), schema
        )
    )
    if conversations is None:
        return report
    all_ids = conversations.toDF("listed").distinct()
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": F.sha2(F.lit(""), 256),
    }
    return all_ids.join(report, F.equal_null("listed", "conv_id"), "left").select(
        F.col("listed").alias("conv_id"),
        *(
            F.when(F.isnull("audit"), value).otherwise(F.col(name)).alias(name)
            for name, value in defaults.items()
        ),
    )
