"""Convert chat event logs to training text with a loss mask, using only built-in Spark functions.

Event schema:

- ``conv_id`` and ``turn``: the conversation and the message's position within it.
- ``message_id``: distinguishes messages that share a turn.
- ``seq``: the order of events within a message.
- ``kind``: ``message`` starts a message, ``delta`` appends streamed text to it, ``edit`` and
  ``regenerate`` replace its text, and ``delete`` removes it.
- ``role`` and ``text``: both nullable. The latest non-null role is used.

Conversations are split into parts with a fixed number of turns to bound task size. If many messages
share a turn or have a null turn, a part is split further into pieces with that number of messages.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, as_column, map_codes
from chartlens.primitives.joins import HotKeys
from chartlens.primitives.ranking import with_row_number
from chartlens.runtime.scratch import materialize, release

TURNS_PER_PART = 128
EVENTS_PER_RUN = 1024
RESET_EVENTS = ("message", "edit", "regenerate", "delete")
PART_KEY = ["conv_id", "part"]
PIECE_KEY = [*PART_KEY, "piece"]
MESSAGE_KEY = [*PART_KEY, "turn", "message_id"]


def _regex_alternation(strings) -> str:
    return "|".join(map(re.escape, strings))


@dataclass(frozen=True)
class ChatTemplate:
    r"""Turn delimiters by role. Roles missing from ``markers`` are written by name using ``other_role``.

    Escaping doubles each backslash and inserts one after the first character of a control string,
    as in ``[\INST]``. This is reversible and prevents message text from injecting a turn.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def control_strings(self) -> list[str]:
        pairs = self.markers.values()
        return [
            *(marker for pair in pairs for marker in pair),
            *self.other_role,
            *self.reserved,
        ]

    def escape(self, text: ColumnOrName) -> Column:
        start_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        first_characters = re.escape(
            "".join(sorted({c[0] for c in self.control_strings}))
        )
        pattern = rf"(?=[\\{first_characters}])(?:\\|{'|'.join(start_patterns)})"
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: ColumnOrName) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        role_prefix, role_suffix, _ = map(F.lit, self.other_role)
        opening_by_role = {name: markers[0] for name, markers in self.markers.items()}
        return map_codes(
            role, opening_by_role, F.concat(role_prefix, self.escape(role), role_suffix)
        )

    def closing(self, role: Column) -> Column:
        closing_by_role = {name: markers[1] for name, markers in self.markers.items()}
        return map_codes(role, closing_by_role, F.lit(self.other_role[2]))

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse rendered text back into an array of ``role`` and ``text`` structs."""
        role_by_opening = {opening: role for role, (opening, _) in self.markers.items()}
        role_prefix, role_suffix, default_closing = self.other_role
        closing_pattern = _regex_alternation(
            [default_closing, *(closing for _, closing in self.markers.values())]
        )
        opening_pattern = f"({_regex_alternation(role_by_opening)})|{re.escape(role_prefix)}(.*?){re.escape(role_suffix)}"
        turn_pattern = f"(?s)(?:{opening_pattern})(.*?)(?:{closing_pattern})"

        def parse_turn(rendered_turn: Column) -> Column:
            marker, role_name = (
                F.regexp_extract(rendered_turn, f"(?s){opening_pattern}", group)
                for group in (1, 2)
            )
            return F.struct(
                map_codes(marker, role_by_opening, self.unescape(role_name)).alias(
                    "role"
                ),
                self.unescape(F.regexp_extract(rendered_turn, turn_pattern, 3)).alias(
                    "text"
                ),
            )

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
        )

    def read_masked(self, formatted: ColumnOrName, spans: ColumnOrName) -> Column:
        """Extract and unescape the text covered by each loss span."""
        text = as_column(formatted)
        return F.transform(
            spans,
            lambda span: self.unescape(text.substr(span["start"] + 1, span["length"])),
        )


def _combine_changes(before: Column, after: Column) -> Column:
    """Merge two consecutive changes to a message. Associative, so logs can be aggregated in runs."""
    text = F.concat(
        F.when(after["restarts"], "").otherwise(before["text"]), after["text"]
    )
    return F.struct(
        (before["restarts"] | after["restarts"]).alias("restarts"),
        F.when(after["restarts"], after["deleted"])
        .otherwise(before["deleted"])
        .alias("deleted"),
        F.coalesce(after["role"], before["role"]).alias("role"),
        text.alias("text"),
    )


def _aggregate_changes(*order_by: ColumnOrName) -> Column:
    """Build an aggregate that deduplicates a group's ``change`` values and applies them in order."""
    sorted_changes = F.sort_array(F.collect_set(F.struct(*order_by, "change")))[
        "change"
    ]
    empty_change = F.struct(
        F.lit(False).alias("restarts"),
        F.lit(False).alias("deleted"),
        F.lit(None).cast("string").alias("role"),
        F.lit("").alias("text"),
    )
    return F.aggregate(sorted_changes, empty_change, _combine_changes).alias("change")


def _events_to_changes(events: DataFrame, turns_per_part: int) -> DataFrame:
    kind = F.col("kind")
    is_delta = F.col("kind") == "delta"
    change = F.struct(
        (~is_delta).alias("restarts"),
        (kind == "delete").alias("deleted"),
        F.col("role").cast("string").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    return events.filter(is_delta | kind.isin(*RESET_EVENTS)).select(
        "conv_id", part, "turn", "message_id", "seq", change.alias("change")
    )


def _changes_to_messages(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(
            *MESSAGE_KEY, F.floor(F.col("seq") / EVENTS_PER_RUN).alias("run")
        )
        .agg(_aggregate_changes("seq", ~F.col("change.restarts")))
        .groupBy(*MESSAGE_KEY)
        .agg(_aggregate_changes("run"))
        .filter(~F.col("change.deleted"))
        .select(
            *MESSAGE_KEY,
            F.coalesce("change.role", F.lit("")).alias("role"),
            "change.text",
        )
    )


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final state of each message as ``conv_id, part, turn, message_id, role, text``.

    Events may arrive out of order and are deduplicated. A null ``seq`` sorts first; for equal
    ``seq``, deltas sort last and remaining ties are broken by content. Events with a null or unknown
    kind are skipped. A null role or text becomes an empty string, and nulls in ``conv_id``, ``turn``
    and ``message_id`` are treated as regular key values. Other columns are ignored.
    """
    return _changes_to_messages(
        _events_to_changes(events, turns_per_part).repartition(*MESSAGE_KEY)
    )


def render(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render one row per conversation piece: ``conv_id, part, piece, n_turns, text, loss_spans``.

    Messages are ordered by turn, role and text. Those with a null turn form the null part, which
    comes after all others. Each loss span holds the zero-based ``start`` and the ``length``, in code
    points, of a message body from one of the template's ``trained_roles``.
    """
    role = F.col("role")
    rendered_df = messages.withColumns(
        {
            "opening": template.opening(role),
            "body": template.escape("text"),
            "closing": template.closing(role),
        }
    ).withColumn("whole", F.concat("opening", "body", "closing"))
    piece_window = Window.partitionBy(*PIECE_KEY).orderBy("turn", "role", "text")
    turn_end = F.sum(F.length("whole")).over(
        piece_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    body_start = F.col("end") - F.length("closing") - F.length("body")
    span = F.struct(
        body_start.cast("int").alias("start"), F.length("body").alias("length")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "whole")))["whole"]
    loss_spans = F.sort_array(
        F.collect_list(F.when(role.isin(*template.trained_roles), span))
    )
    return (
        rendered_df.withColumn("end", turn_end)
        .groupBy(*PIECE_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns, "").alias("text"),
            loss_spans.alias("loss_spans"),
        )
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Reconstruct and render the messages of an event log; ``whole`` flags unsplit conversations.

    Each row holds at most ``turns_per_part`` messages, which are never split or truncated. Events
    of a conversation that fits in one row are shuffled once. An empty log returns no rows.
    """

    def render_single_row(changes: DataFrame) -> DataFrame:
        messages = _changes_to_messages(changes.repartition(*PART_KEY)).withColumn(
            "piece", F.lit(0).cast("long")
        )
        return render(messages, template).withColumn("whole", F.lit(True))

    def render_in_pieces(changes: DataFrame) -> DataFrame:
        numbered_df = with_row_number(
            _changes_to_messages(changes),
            PART_KEY,
            ["turn", "role", "text", "message_id"],
        )
        messages = numbered_df.withColumn(
            "piece", F.expr(f"(place - 1) DIV {turns_per_part}")
        )
        return render(messages, template).withColumn("whole", F.lit(False))

    changes = _events_to_changes(events, turns_per_part).withColumn(
        "key", F.struct("conv_id")
    )
    part = F.struct("part")
    is_long = (F.count("*") > turns_per_part) | (F.min(part) != F.max(part))
    long_conversations = materialize(
        changes.groupBy("key", *MESSAGE_KEY[1:])
        .count()
        .groupBy("key")
        .agg(is_long.alias("is_long"), F.sum("count").alias("count"))
        .filter("is_long"),
        "long-conversations",
    )
    if long_conversations.isEmpty():
        release(long_conversations)
        return render_single_row(changes)
    hot_keys = HotKeys(long_conversations, ["key"])
    short_df, long_df = (
        hot_keys.join(changes, long_conversations, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    return render_single_row(short_df).union(render_in_pieces(long_df))


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation sizes and digests of the parsed turns and the loss-span text.

    Comparing these with the source digests verifies that nothing was lost or injected. Rows are
    parsed independently, but hashing is sequential, so split conversations are concatenated first.
    """
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    parsed_df = formatted.withColumn("turns", template.read_turns("text")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("said"),
        F.array_join(template.read_masked("text", "loss_spans"), "").alias("trained"),
        F.struct(F.isnull("part"), "part", "piece").alias("order"),
        "whole",
    )

    def concat_in_order(col_name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("order", col_name)))[col_name], ""
        )

    reassembled_df = (
        parsed_df.filter("NOT whole")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns"),
            F.sum("formatted_chars"),
            concat_in_order("said"),
            concat_in_order("trained"),
        )
    )
    return (
        parsed_df.filter("whole")
        .drop("order", "whole")
        .union(reassembled_df)
        .select(
            "conv_id",
            "n_turns",
            F.sha2("said", 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
