"""Find the minimum-cost edits that make a few dozen turns match the grammar ``(s?(ua)+)?``.

The grammar has at most one string of each length. The turns are aligned to these targets with the
Wagner-Fischer algorithm, in order of their lower bound on cost. The best cost so far bounds the
number of insertions in any better alignment, and therefore the diagonal band to search for the next
target (Ukkonen, 1985). An alignment's ``audit`` is its edit script, with one letter per edit. Cost
ties are broken by the lexicographically smallest script.

A segment from the middle of a conversation is aligned between two grammar states. Each insertion
belongs to the segment of the turn that follows it, so a segment's edit scripts are prefix-free and
full scripts can be compared segment by segment.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST = 2
INSERT_COST = 5
REROLE_COST = 1
TRUNCATED_COST = 5
# Per-turn fault codes. Blank and duplicate turns must be deleted.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
# Roles that an edit can assign, keyed by initial.
ROLES = {"u": "user", "a": "assistant"}

START, INSTRUCTED, ASKED, ANSWERED, END = range(5)
TRANSITIONS = {
    START: {"s": INSTRUCTED, "u": ASKED},
    INSTRUCTED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}
ACCEPTING_STATES = (START, ANSWERED)


class Alignment(NamedTuple):
    cost: float
    audit: str
    target: str


INFEASIBLE_ALIGNMENT = Alignment(math.inf, "", "")


class SegmentPath(NamedTuple):
    """The minimum-cost path through a segment between two states.

    ``rank`` is the lexicographic rank of its edit script among the segment's paths.
    """

    entry: int
    exit: int
    cost: int
    rank: int


def _generate_targets(entry: int, exit: int, max_length: int) -> Iterator[str]:
    frontier = {"": entry}
    for _ in range(max_length + 1):
        for target, state in frontier.items():
            if state == exit or (exit == END and state in ACCEPTING_STATES):
                yield target
        frontier = {
            t + role: dst
            for t, src in frontier.items()
            for role, dst in TRANSITIONS[src].items()
        }


def _align_banded(
    turns: Sequence[tuple[str, int]], target: str, max_inserts: int, is_last: bool
) -> Alignment:
    """Return the best alignment within the diagonal band reachable with ``max_inserts`` insertions.

    ``turns`` holds (role initial, penalty if not deleted) pairs. The DP table stores suffix costs,
    so the traceback runs forward and breaks each tie with the lexicographically smallest edit.
    """
    n, m = len(turns), len(target)
    dp = [[(math.inf, "")] * (m + 1) for _ in range(n + 1)]
    dp[n][m] = (0, "")
    for i in range(n, -1, -1):
        for j in range(
            min(m, i + max_inserts), max(0, i - (max_inserts + n - m)) - 1, -1
        ):
            best = dp[i][j]
            can_assign_role = j < m and target[j] in ROLES
            if can_assign_role and (i < n or is_last):
                best = (dp[i][j + 1][0] + INSERT_COST, INSERT)
            if i < n:
                initial, penalty = turns[i]
                best = min(best, (dp[i + 1][j][0] + DELETE_COST, DELETE))
                if j < m and initial == target[j]:
                    best = min(best, (dp[i + 1][j + 1][0] + penalty, KEEP))
                elif can_assign_role:
                    best = min(
                        best, (dp[i + 1][j + 1][0] + penalty + REROLE_COST, REROLE)
                    )
            dp[i][j] = best
    if dp[0][0][0] == math.inf:
        return INFEASIBLE_ALIGNMENT
    i, j, edit_script = 0, 0, ""
    while edit := dp[i][j][1]:
        i = i + (edit != INSERT)
        j = j + (edit != DELETE)
        edit_script = edit_script + edit
    return Alignment(dp[0][0][0], edit_script, target)


def _min_cost_alignment(
    turns: Sequence[tuple[str, int]], entry: int, exit: int
) -> Alignment:
    num_truncated = sum(penalty > 0 for _, penalty in turns)

    def min_inserts(target: str) -> int:
        return max(len(target) - len(turns), 0)

    def cost_lower_bound(target: str, inserts: int) -> int:
        deletes = inserts + len(turns) - len(target)
        kept_truncated = max(num_truncated - deletes, 0)
        return (
            INSERT_COST * inserts
            + DELETE_COST * deletes
            + TRUNCATED_COST * kept_truncated
        )

    # Two consecutive insertions are never optimal, except to complete a lone system turn.
    targets = _generate_targets(entry, exit, 2 * len(turns) + 2)
    best = INFEASIBLE_ALIGNMENT
    for bound, target in sorted(
        (cost_lower_bound(t, min_inserts(t)), t) for t in targets
    ):
        if bound > best.cost:
            break
        inserts = min_inserts(target)
        if best == INFEASIBLE_ALIGNMENT:
            best = _align_banded(turns, target, inserts, exit == END)
        while (
            inserts < len(target) and cost_lower_bound(target, inserts + 1) <= best.cost
        ):
            inserts += 1
        best = min(best, _align_banded(turns, target, inserts, exit == END))
    return best


def align(initials: str, faults: str, entry: int = START, exit: int = END) -> Alignment:
    """Return the minimum-cost alignment, given one role initial and one fault code per turn."""
    delete_mask = [fault in (BLANK, DUPLICATE) for fault in faults]
    turns = [
        (initial, TRUNCATED_COST * (fault == TRUNCATED))
        for initial, fault, must_delete in zip(initials, faults, delete_mask)
        if not must_delete
    ]
    best = _min_cost_alignment(turns, entry, exit)
    if best == INFEASIBLE_ALIGNMENT:
        return best
    # Deletions sort before insertions, so place the mandatory deletions as early as possible.
    edits, edit_script = iter(best.audit), ""
    for must_delete in delete_mask:
        edit_script += DELETE if must_delete else next(edits)
        while edit_script[-1] == INSERT:
            edit_script += next(edits)
    return Alignment(
        best.cost + DELETE_COST * sum(delete_mask),
        edit_script + "".join(edits),
        best.target,
    )


def apply_alignment(alignment: Alignment) -> list[tuple[str, int | None, str | None]]:
    """Return (edit, source index, new role) for each output turn, with None where not applicable."""
    output_turns = []
    source_index = 0
    initials = iter(alignment.target)
    for edit in alignment.audit:
        if edit != DELETE:
            initial = next(initials)
            role = None if edit == KEEP else ROLES[initial]
            output_turns.append((edit, None if edit == INSERT else source_index, role))
        source_index += edit != INSERT
    return output_turns


def _rank_paths(paths: list[tuple]) -> list[SegmentPath]:
    return [SegmentPath(*path, rank) for rank, (_, *path) in enumerate(sorted(paths))]


def crossings(initials: str, faults: str, is_last: bool) -> list[SegmentPath]:
    """Return the best path through a segment for each feasible (entry, exit) state pair."""
    state_pairs = product(TRANSITIONS, [END] if is_last else TRANSITIONS)
    alignments = [(align(initials, faults, *states), states) for states in state_pairs]
    return _rank_paths(
        [(a.audit, *states, a.cost) for a, states in alignments if a.cost < math.inf]
    )


def _best_paths_by_state(
    stretches: Sequence[Sequence[SegmentPath]], entry: int
) -> dict[int, tuple]:
    """Map each reachable final state to the (cost, ranks, visited states) of its best path."""
    paths = {entry: (0, (), (entry,))}
    for segment_paths in stretches:
        next_paths = {}
        for edge in (edge for edge in segment_paths if edge.entry in paths):
            cost, ranks, states = paths[edge.entry]
            path = (cost + edge.cost, (*ranks, edge.rank), (*states, edge.exit))
            next_paths[edge.exit] = min(path, next_paths.get(edge.exit, path))
        paths = next_paths
    return paths


def chained(stretches: Sequence[Sequence[SegmentPath]]) -> list[SegmentPath]:
    """Merge the ``crossings`` of consecutive segments into the paths of one combined segment."""
    paths = [
        (entry, *path)
        for entry in TRANSITIONS
        for path in _best_paths_by_state(stretches, entry).items()
    ]
    return _rank_paths(
        [(ranks, entry, exit, cost) for entry, exit, (cost, ranks, _) in paths]
    )


def route(
    stretches: Sequence[Sequence[SegmentPath]], entry: int, exit: int
) -> list[tuple[int, int]]:
    """Return each segment's (entry, exit) states on the best path through consecutive segments."""
    _, _, states = _best_paths_by_state(stretches, entry)[exit]
    return list(zip(states, states[1:]))
