"""Repair of chat conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Each turn can be kept, given another role or
deleted, and empty turns can be inserted. Of the cheapest ways to a sound
conversation, the one whose letters (``EDITS``) come first in the alphabet is
taken, so that a repair can be repeated and audited.

Costs are computed from the last turn back. The places of a conversation
(a turn and what precedes it) and their cheapest edits form a graph, whose
places are ranked by the letters that follow: by one letter, then two, four
and so on, with pointers that reach twice as far each time. The ranks pick
each place's edit, and the pointers list the path.

The turns of a conversation reach one task in order, twice: first to be
judged, then to be edited. Only a few bytes for each turn are kept in between,
never texts, so a conversation may be longer than a task's memory.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import SPACES
from fleetlake.llm.rows import record_batches

EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "change role"}
_BLANKS = SPACES.decode()
_ENDS = (".", "!", "?")
#: What a repaired conversation ends with so far, and the roles that may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWING = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))
_ROLES = ("", "system", "user", "assistant")
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
FAULTS = (None, "truncated", "blank", "duplicate")
#: Costs from the end of a conversation on: a lone system turn still needs two more, a user's one.
_END_COSTS = (0, 4, 2, 0)
#: Turns whose paths are ranked together; longer conversations are taken in parts.
_TOGETHER = 1 << 13

EDITED_SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"
_EDITED = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), *((name, pa.string()) for name in ("role", "text", "fault", "edit", "new_role"))]
)
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_REPORT = pa.schema(
    [("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def edit_cost(edit: str, fault: str | None) -> int:
    return {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (fault == "truncated" and edit != "D")


@functools.cache
def _choices(kind: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[list[tuple[str, bool, int]]]]:
    """Costs from a turn on, and its cheapest edits, for each thing that may precede it.

    ``after`` holds the costs from the next turn on. An edit is its letter,
    whether it deals with the turn (an insertion leaves it), and what the
    conversation then ends with.
    """
    initial, fault = divmod(kind, 4)
    ways: list[dict[tuple[str, bool, int], int]] = []
    for before, following in enumerate(_FOLLOWING):
        way = {("D", True, before): edit_cost("D", None) + after[before]}
        if fault in (FINE, TRUNCATED):
            for role in following:
                if role == initial:
                    way["K", True, role] = edit_cost("K", FAULTS[fault]) + after[role]
                if role != SYSTEM:
                    way["R", True, role] = edit_cost("R", FAULTS[fault]) + after[role]
        ways.append(way)
    costs = [min(way.values()) for way in ways]
    for _ in range(2):  # at most two insertions in a row are ever worth their cost
        for before, following in enumerate(_FOLLOWING):
            for role in following:
                if role != SYSTEM:
                    ways[before]["I", False, role] = edit_cost("I", None) + costs[role]
            costs[before] = min(ways[before].values())
    return tuple(costs), [sorted(edit for edit, cost in way.items() if cost == costs[before]) for before, way in enumerate(ways)]


@functools.cache
def _table(kind: int, after: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``_choices`` as arrays [place, edit]: letters (255 for none) and how many places ahead the edit leads."""
    letters, steps = np.full((4, 4), 255, np.int64), np.zeros((4, 4), np.int64)
    for before, edits in enumerate(_choices(kind, after)[1]):
        for i, (letter, done, role) in enumerate(edits):
            letters[before, i], steps[before, i] = ord(letter), 4 * done + role - before
    return letters, steps


#: Past the last turn only insertions are left, and a sound conversation just ends (letter 0).
_AT_END = (np.array([[0], [73], [73], [0]]) + np.array([0, 255, 255, 255]), np.array([[0], [1], [1], [0]]) * np.array([1, 0, 0, 0]))
#: Where a part of a longer conversation ends, the path goes on in the next part.
_AT_CUT = (np.array([[0, 255, 255, 255]] * 4), np.zeros((4, 4), np.int64))


def _ranked_paths(letters: np.ndarray, targets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The least path from each start: (number of the start, place, its target) in order, and where each path ends."""
    places = np.arange(len(letters))
    chosen = np.zeros(len(letters), np.int64)
    while True:
        rank, jumps = letters[places, chosen], [targets[places, chosen]]
        while True:  # ranks by 1, 2, 4 ... letters
            rank = np.unique(rank * (len(places) + 256) + rank[jumps[-1]], return_inverse=True)[1]
            further = jumps[-1][jumps[-1]]
            if (further == jumps[-1]).all():
                break
            jumps.append(further)
        best = np.argmin(letters * len(places) + rank[targets], axis=1)
        if (best == chosen).all():
            break
        chosen = best
    path, owner, order = starts, np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for level in range(len(jumps) - 1, -1, -1):
        path, owner, order = (
            np.concatenate([path, jumps[level][path]]), np.concatenate([owner, owner]), np.concatenate([order, order + (1 << level)])
        )
        going = letters[path, 0] > 0
        path, owner, order = path[going], owner[going], order[going]
    sequence = np.lexsort([order, owner])
    path = path[sequence]
    return owner[sequence], letters[path, chosen[path]], jumps[0][path], jumps[-1][starts]


def cheapest_edits(conversations: list[bytes]) -> list[bytes]:
    """For each conversation, given as one byte for each turn (see ``_kind``), its edits in order.

    Each edit is two bytes: its letter and the number of the role that the
    conversation then ends with.
    """
    after: list[list[tuple[int, ...]]] = []
    for kinds in conversations:
        costs = [_END_COSTS]
        for kind in reversed(kinds):
            least = min(costs[-1])
            costs.append(_choices(kind, tuple(c - least for c in costs[-1]))[0])
        after.append(costs[::-1])
    edits = [bytearray() for _ in conversations]
    waiting = [(number, 0, NOTHING) for number in range(len(conversations))]
    while waiting:
        tables, starts, ends = [], [], []
        for number, first, before in waiting:
            kinds = conversations[number]
            last = min(first + _TOGETHER, len(kinds))
            starts.append(4 * len(tables) + before)
            for turn in range(first, last):
                costs = after[number][turn + 1]
                least = min(costs)
                tables.append(_table(kinds[turn], tuple(c - least for c in costs)))
            tables.append(_AT_END if last == len(kinds) else _AT_CUT)
            ends.append((number, last))
        letters = np.concatenate([t[0] for t in tables])
        targets = np.arange(len(letters))[:, None] + np.concatenate([t[1] for t in tables])
        owners, found, reached, left_at = _ranked_paths(letters, targets, np.array(starts))
        pairs = np.stack([found, reached % 4], axis=1).astype(np.uint8)
        cuts = np.searchsorted(owners, np.arange(len(waiting) + 1))
        for i, (number, _) in enumerate(ends):
            edits[number] += pairs[cuts[i] : cuts[i + 1]].tobytes()
        waiting = [(number, last, int(place) % 4) for (number, last), place in zip(ends, left_at, strict=True) if last < len(conversations[number])]
    return [bytes(e) for e in edits]


def _kind(role: str, text: str, seen: set[bytes]) -> int:
    """A turn's role and first fault in one number."""
    words = text.rstrip(_BLANKS)
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    fault = BLANK if not words else DUPLICATE if digest in seen else FINE if words.endswith(_ENDS) else TRUNCATED
    seen.add(digest)
    return 4 * _INITIALS.get(role[:1], NOTHING) + fault


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of ``EDITED_SCHEMA``; input sorted by ``again``, conversation and order of turns."""
    plans: list[tuple[bytes, bytes]] = []
    judged: list[bytes] = []

    def plan() -> None:
        plans.extend(zip(judged, cheapest_edits(judged), strict=True))
        judged.clear()

    for (again, conv_id), turns in itertools.groupby(_rows(batches), lambda row: row[:2]):
        if not again:
            seen: set[bytes] = set()
            judged.append(bytes(_kind(role, text, seen) for _, _, _, role, text in turns))
            if sum(map(len, judged)) >= _TOGETHER:
                plan()
            continue
        if judged:
            plan()
            plans.reverse()
        kinds, edits = plans.pop()
        steps = zip(edits[::2].decode(), edits[1::2], strict=True)
        for kind, (_, _, turn, role, text) in zip(kinds, turns, strict=True):
            for edit, then in steps:
                if edit != "I":
                    break
                yield conv_id, None, None, None, None, edit, _ROLES[then]
            yield conv_id, turn, role, text, FAULTS[kind % 4], edit, {"D": None, "K": role, "R": _ROLES[then]}[edit]
        for edit, then in steps:
            yield conv_id, None, None, None, None, edit, _ROLES[then]


def _report(edited: Iterator[tuple]) -> Iterator[tuple]:
    """One row of ``REPORT_SCHEMA`` for each conversation of ``_edit``'s rows."""
    for conv_id, steps in itertools.groupby(edited, lambda row: row[0]):
        first = last = before = None
        turns = illegal = cost = 0
        faults = dict.fromkeys(FAULTS, 0)
        audit: list[str] = []
        digest, joint = hashlib.sha256(), ""
        for _, turn, role, text, fault, edit, new_role in steps:
            audit.append(edit)
            cost += edit_cost(edit, fault)
            if edit != "I":
                faults[fault] += 1
                illegal += before is not None and before[:1] + role[:1] not in ("su", "ua", "au")
                before = role
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            if edit != "D":
                digest.update(f"{joint}{new_role}:{text or ''}".encode())
                joint = "\n"
        gaps = last - first + 1 - turns if turns else 0
        yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))]
    twice = turns.select(*columns).select(F.explode(F.array(F.lit(False), F.lit(True))).alias("again"), "*")
    return twice.repartition("conv_id").sortWithinPartitions("again", "conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with its fault and its edit, and the turns to insert.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored. Turns are taken by number, unnumbered ones first, and
    those of one number by role and text. The first of these faults counts:
    *blank* (nothing but white space), *duplicate* (an earlier turn has the
    same role and text), *truncated* (does not end in a full stop, exclamation
    or question mark). Blank and duplicate turns are always deleted.

    ``edit`` is a letter of ``EDITS``, ``new_role`` the role afterwards (null
    for deleted turns). Inserted turns have neither number nor text. The rows
    of a conversation stay together and in order within a partition. Null
    roles and texts count as empty, turns without a conversation id form one
    conversation, and an empty table gives an empty result.
    """
    return _in_order(turns).mapInArrow(lambda batches: record_batches(_edit(batches), _EDITED), EDITED_SCHEMA)


def repair_reports(turns: DataFrame) -> DataFrame:
    """For each conversation: its faults, the edits of ``edited_turns`` and a digest of what they lead to.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``audit`` has a letter for each edit. ``repaired_sha256`` is of the lines
    ``role:text`` of the repaired conversation.
    """
    return _in_order(turns).mapInArrow(lambda batches: record_batches(_report(_edit(batches)), _REPORT), REPORT_SCHEMA)
