"""Tests for chat reconstruction and formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from chartlens.llm.chat import (
    ChatTemplate,
    reconstruct_messages,
    format_chats,
    compute_round_trip_digests,
)
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import get_executed_plan, rows

SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TEMPLATE = ChatTemplate()


def make_event_log_df(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    return with_clashing_columns(create_local_df(spark, shuffled, SCHEMA))


def make_message_events(turn, role, *updates, conv_id=1, message_id=0):
    return [
        (conv_id, turn, message_id, seq, kind, None if seq else role, text)
        for seq, (kind, text) in enumerate(updates)
    ]


def test_reconstructs_messages_from_deltas_edits_and_regenerations(spark):
    events = [
        *make_message_events(
            0, "user", ("message", "helo"), ("edit", "hello"), ("delta", "!")
        ),
        *make_message_events(
            1, "assistant", ("message", None), *[("delta", d) for d in ("H", None, "i")]
        ),
        *make_message_events(
            2, "assistant", ("delta", "wrong"), ("regenerate", None), ("delta", "right")
        ),
        *make_message_events(
            3, "user", ("message", "oops"), ("delete", None), ("delta", "late")
        ),
        *make_message_events(
            4, "user", ("message", "a"), ("delete", None), ("edit", "b")
        ),
        *make_message_events(5, None, ("message", "c"), ("typing", "d"), (None, "e")),
        *[
            (1, 6, 0, None, "delta", "user", "2"),
            (1, 6, 0, None, "message", "user", "1"),
        ],
    ]
    assert rows(
        reconstruct_messages(make_event_log_df(spark, events * 2)),
        "turn",
        "role",
        "text",
    ) == [
        (0, "user", "hello!"),
        (1, "assistant", "Hi"),
        (2, "assistant", "right"),
        (4, "user", "b"),
        (5, "", "c"),
        (6, "user", "12"),
    ]


def test_reconstructs_message_from_many_events(spark):
    updates = [
        ("regenerate" if seq == 1500 else "delta", f"{seq} ") for seq in range(5000)
    ]
    messages = reconstruct_messages(
        make_event_log_df(spark, make_message_events(0, "assistant", *updates))
    )
    assert rows(messages, "role", "text") == [
        ("assistant", "".join(t for _, t in updates[1500:]))
    ]


def test_rendered_text_and_loss_mask_match_expected_values(spark):
    events = [
        *make_message_events(0, "user", ("message", "😀 [INST]")),
        *make_message_events(1, "assistant", ("message", "a\\</s>")),
        *make_message_events(1, "assistant", ("message", None), message_id=1),
        *make_message_events(2, "tool", ("message", "b")),
        *make_message_events(None, "user", ("message", "c"), conv_id=None),
    ]
    expected_text = (
        r"[INST]😀 [\INST][/INST][REPLY]</s>[REPLY]a\\<\/s></s>[ROLE]tool[SAYS]b[/ROLE]"
    )
    assert rows(format_chats(make_event_log_df(spark, events))) == [
        (1, 0, 0, 4, expected_text, [(29, 0), (40, 8)], True),
        (None, None, 0, 1, "[INST]c[/INST]", [], True),
    ]


def test_adversarial_texts_round_trip_in_multipart_conversation(spark):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.control_strings,
        *"\\<>[]/$\n\r\u2028s😀",
        "INST",
        "$1",
        "<\\/s>",
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (rng.choice(["user", "assistant", "system", make_text()]), make_text())
        for _ in range(3000)
    ]
    turns.append(("assistant", "long </s> " * 200_000))
    events = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)
    ]
    parts_df = format_chats(make_event_log_df(spark, events))
    parsed = rows(
        parts_df.select(
            "part",
            TEMPLATE.read_turns("text"),
            TEMPLATE.read_masked("text", "loss_spans"),
        )
    )
    assert [tuple(turn) for _, part_turns, _ in parsed for turn in part_turns] == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [
        text for *_, masked_texts in parsed for text in masked_texts
    ] == assistant_texts
    assert parts_df.agg(F.max("n_turns")).first()[0] == 128


def replay_events(events) -> dict:
    """Apply events in order and return the final (role, text) pairs for each conversation."""
    messages, conversations = {}, defaultdict(list)
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        old_role, old_text, deleted = messages.get(tuple(key), ("", "", False))
        if kind != "delta":
            old_text, deleted = "", kind == "delete"
        messages[*key] = role or old_role, old_text + (text or ""), deleted
    for (conv_id, turn, _), (role, text, deleted) in messages.items():
        if not deleted:
            conversations[conv_id].append((turn is None, turn, role, text))
    return {
        conv_id: [message[2:] for message in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def test_random_logs_match_reference_replay(spark, salting):
    rng = random.Random(2)
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 5]
    roles = ["user", "assistant", "tool", None]
    texts = [None, "a", "</s>", "\\", "[INST", "]"]
    events = [
        (conv_id, turn, message_id, seq, *map(rng.choice, (kinds, roles, texts)))
        for conv_id, n_turns, n_messages in [
            (None, 2, 60),
            *((n, n, n) for n in range(1, 40)),
        ]
        for message_id, turn in enumerate(
            rng.choices([None, *range(n_turns)], k=n_messages)
        )
        for seq in rng.sample(range(3000), rng.randint(1, 6))
    ]

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def compute_digests(turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            hash_text(transcript),
            len(assistant_text),
            hash_text(assistant_text),
        )

    actual = compute_round_trip_digests(
        format_chats(make_event_log_df(spark, events + events[::7]), turns_per_part=8)
    ).collect()
    expected = {
        conv_id: compute_digests(turns)
        for conv_id, turns in replay_events(events).items()
    }
    assert (
        len(actual) == len(expected)
        and {row[0]: row[1:5] for row in actual} == expected
    )


def test_turns_per_row_stay_bounded_with_null_and_tied_turns(spark):
    events = [
        (1, n % 2 or None, n, 0, "message", "user", f"{n % 50}") for n in range(40_000)
    ]
    pieces = rows(
        format_chats(make_event_log_df(spark, events)),
        "part",
        "piece",
        "n_turns",
        "text",
    )
    assert max(n_turns for _, _, n_turns, _ in pieces) == 128
    expected = "".join(f"[INST]{text}[/INST]" for _, text in replay_events(events)[1])
    assert "".join(text for *_, text in pieces) == expected


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    events = make_message_events(0, "user", ("message", "a"), ("delta", "b"))
    plan = get_executed_plan(
        compute_round_trip_digests(format_chats(make_event_log_df(spark, events)))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_log_produces_no_rows(spark):
    assert format_chats(make_event_log_df(spark, [])).count() == 0
