"""Test conversation repair against a brute-force reference, using corrupted synthetic turns."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from chartlens.llm.alignment import align
from chartlens.llm.queries import read_table
from chartlens.llm.repair import repair_conversations, build_repair_report
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import read_raw_rows, rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def find_min_cost_edits(
    role_codes: str, defect_codes: str, exhaustive: bool = False
) -> tuple[int, str, str]:
    """Find the minimum-cost edit script, breaking ties by audit string.

    Unless `exhaustive` is set, search states are deduplicated by rows consumed and last role.
    """
    heap, visited = [(0, "", "", 0)], set()
    while True:
        cost, audit, roles, position = heapq.heappop(heap)
        state = (audit, roles) if exhaustive else (position, roles[-1:])
        if state in visited or not re.fullmatch("s?(ua)*u?", roles):
            continue
        visited.add(state)
        if position == len(defect_codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        edits = [(5, "I", role, 0) for role in ROLES]
        if position < len(defect_codes):
            edits.append((2, "D", "", 1))
            if defect_codes[position] not in "bd":
                penalty = 5 * (defect_codes[position] == "t")
                edits += [
                    (penalty, "K", role_codes[position], 1),
                    *((penalty + 1, "R", r, 1) for r in ROLES),
                ]
        for edit_cost, edit, role, step in edits:
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, roles + role, position + step)
            )


def reference_repair(turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    sorted_turns = sorted(
        (n is not None, n, role or "", text or "") for n, role, text in turns
    )
    messages = [(role, text) for _, _, role, text in sorted_turns]
    defect_codes = ""
    for index, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "b": not last_char,
            "d": (role, text) in messages[:index],
            "t": last_char not in ".!?",
            "-": 1,
        }
        defect_codes += next(filter(checks.get, checks))
    role_codes = "".join(role[:1] or "?" for role, _ in messages)
    cost, audit, roles = find_min_cost_edits(role_codes, defect_codes)

    message_iter, lines = iter(messages), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else ROLES[roles[len(lines)]]}:{text}")
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defect_codes.count, "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_report(records, conv_ids=()) -> dict:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, *turn in records:
        turns_by_conv[conv_id].append(turn)
    return {
        conv_id: reference_repair(turns) for conv_id, turns in turns_by_conv.items()
    }


def report_to_dict(report_df) -> dict:
    report_rows = report_df.collect()
    assert len({row.conv_id for row in report_rows}) == len(report_rows)
    return {row.conv_id: row[1:] for row in report_rows}


def make_corrupted_turns(conv_id, num_turns: int) -> list[tuple]:
    rng, records = Random(conv_id or 0), []
    for turn in range(num_turns):
        role = rng.choice(
            [*[ROLES["ua"[turn % 2]]] * 8, "system", "user", "agent", "tool", None]
        )
        text = rng.choice(
            [*[f"Turn {turn}."] * 6, "Again!\n", "cut", ".\xa0", " \t", "", None]
        )
        turn_number = rng.choice([*[turn] * 20, turn + 1, None])
        records += [(conv_id, turn_number, role, text)] * rng.choice([0, 2, *[1] * 12])
    return records


def test_banded_alignment_matches_reference_on_all_short_patterns():
    turns = [*product("sua?", "-t"), ("u", "b")]
    for pattern in (
        candidate for size in range(5) for candidate in product(turns, repeat=size)
    ):
        role_codes, defect_codes = (
            "".join(turn[field] for turn in pattern) for field in (0, 1)
        )
        assert align(role_codes, defect_codes) == find_min_cost_edits(
            role_codes, defect_codes, exhaustive=True
        )


def test_banded_alignment_matches_reference_on_longer_patterns():
    rng = Random(0)
    for size in [*range(5, 45)] * 8:
        role_codes = "".join(rng.choices(["ua", "ua", "ua", "u", "a", "s"], k=size))[
            :size
        ]
        defect_codes = "".join(rng.choices("-------tbd", k=size))
        assert align(role_codes, defect_codes) == find_min_cost_edits(
            role_codes, defect_codes
        )


def test_sample_report_matches_reference(spark, sample_dir):
    records = [
        tuple(row.values()) for row in read_raw_rows(sample_dir, "conversations")
    ]
    report_df = build_repair_report(
        repair_conversations(read_table(spark, sample_dir, "conversations"))
    )
    assert report_to_dict(report_df) == reference_report(records)


@pytest.mark.parametrize(
    ("turns_per_part", "parts_per_run"), [(32, 256), (3, 12), (1, 30)]
)
def test_repair_is_independent_of_part_size(
    spark, salting, turns_per_part, parts_per_run
):
    records = [
        row
        for conv_id in range(1, 90)
        for row in make_corrupted_turns(conv_id, conv_id % 14)
    ]
    records += make_corrupted_turns(None, 400) + [
        (100, n, "user", " ") for n in range(64)
    ]
    records += [(100, 64, "system", "Late."), (100, 65, "user", "x" * 10**6 + "?")]
    records += [(101, None, None, None)]
    turns = with_clashing_columns(
        create_local_df(spark, records, SCHEMA).repartition(3)
    )
    parts = repair_conversations(
        turns, turns_per_part=turns_per_part, parts_per_run=parts_per_run
    )
    conv_ids_df = turns.select("conv_id").union(spark.range(200, 201))
    assert report_to_dict(build_repair_report(parts, conv_ids_df)) == reference_report(
        records, [200]
    )


def test_repaired_turns_record_provenance(spark):
    roles = ["system", "user", "user", "user", *["assistant", "user"] * 3]
    roles += ["user", "assistant"] * 4
    records = [
        (1, 2 * n, role, "" if n == 1 else f"{n}.") for n, role in enumerate(roles)
    ]
    records += [(2, -(2**63), "tool", "Hi."), (2, 2**63 - 1, "assistant", "Ho.")]
    first, second = sorted(
        repair_conversations(create_local_df(spark, records, SCHEMA)).collect()
    )
    assert (first.gaps, first.blank, first.cost, first.audit[:6]) == (
        17,
        1,
        6,
        "KDDKKK",
    )
    assert [turn.turn for turn in first.turns[:3]] == [0, 6, 8]
    assert second.gaps is None and second.whole
    assert [turn[1:] for turn in second.turns] == [
        ("user", "Hi.", "R"),
        ("assistant", "Ho.", "K"),
    ]


def test_part_size_is_bounded_with_null_turn_numbers(spark):
    turns = spark.range(5000).selectExpr(
        "1L conv_id", "null turn", "'user' role", "'Hi.' text"
    )
    audits = [audit for _, audit in rows(repair_conversations(turns), "part", "audit")]
    assert max(map(len, audits)) == 32 and "".join(audits) == "D" * 5000


def test_handles_empty_input(spark):
    assert (
        build_repair_report(
            repair_conversations(create_local_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
