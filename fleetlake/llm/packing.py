"""Packing of tokenised documents into training sequences of a fixed length.

Documents of one length are interchangeable, so packing is planned from the
number of pieces of each length (at most as many numbers as a sequence has
tokens), and Spark then deals the actual pieces out by their rank within their
length. The plan follows the linear grouping scheme: long lengths are rounded
up within groups of equal cardinality, which leaves few sizes; combinations of
these sizes that fill a sequence best are used as often as they can be; the
actual documents take their places; short pieces then go where they fit best.
How many groups and which lengths count as long matters for the outcome, so a
few settings are planned and the one with the fewest sequences is used.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tokens import encoder, tokenizer_folder
from fleetlake.sources.workspace import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
)
#: Pieces as first written: with the task that made them, and how many of their length it had made before.
_NUMBERED = _PIECES.append(pa.field("task", pa.int32())).append(pa.field("within", pa.int64()))
NUMBERED_SCHEMA = PIECE_SCHEMA + ", task int, within long"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"

#: Groups of long lengths, and the share of a sequence above which a length is long. With one half, a
#: sequence takes one long piece and the plan is never worse than best-fit decreasing.
SETTINGS = ((256, 0.5), (256, 0.25), (1024, 0.25))


def cut_points(n_tokens: int, size: int) -> list[int]:
    """Where the pieces of a document start and end; only the first may be shorter than ``size``."""
    first = n_tokens % size or min(n_tokens, size)
    return [0, *range(first, n_tokens + 1, size)]


def plan_packing(counts: np.ndarray, size: int, groups: int = 256, long_share: float = 0.25) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n, as (length, first rank, count, first sequence, offset).

    Each entry puts ``count`` pieces of one length, from ``first rank`` on,
    into consecutive sequences at the same offset.
    """
    left = counts.astype(np.int64).copy()
    used = np.zeros(size + 1, np.int64)
    plan: list[tuple[int, int, int, int, int]] = []
    bins: dict[int, list[tuple[int, int]]] = {}  # by free tokens: (first sequence, count)
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, int(used[length]), count, sequence, offset))
        used[length] += count
        left[length] -= count

    place_long = [n for n in range(size, int(size * long_share), -1) if left[n]]
    per_group = max(1, -(-int(left[place_long].sum()) // groups)) if place_long else 1
    rounded: dict[int, list[int]] = {}  # greatest length of a group: its lengths, longest first
    top, held = 0, per_group
    for n in place_long:
        if held >= per_group:
            top, held = n, 0
            rounded[top] = []
        rounded[top].append(n)
        held += int(left[n])
    while sizes := [top for top, members in rounded.items() if left[members].any()]:
        pattern = _best_pattern(sizes, {t: int(left[rounded[t]].sum()) for t in sizes}, size)
        times = min(int(left[rounded[t]].sum()) // pattern.count(t) for t in set(pattern))
        parts = [(sequences, times, 0)]  # (first sequence, count, tokens so far)
        sequences += times
        for t in pattern:
            filled = []
            for first, count, offset in parts:
                while count:
                    n = next(n for n in rounded[t] if left[n])
                    some = min(count, int(left[n]))
                    place(n, some, first, offset)
                    filled.append((first, some, offset + n))
                    first, count = first + some, count - some
            parts = filled
        for first, count, offset in parts:
            bins.setdefault(size - offset, []).append((first, count))
    for n in range(size, 0, -1):  # short pieces, and the best fit for each
        while left[n]:
            free = min((f for f in bins if f >= n), default=0)
            if not free:
                each = size // n
                opened = -(-int(left[n]) // each)
                bins.setdefault(size, []).append((sequences, opened))
                sequences += opened
                continue
            first, count = bins[free].pop()
            if not bins[free]:
                del bins[free]
            some = min(count, int(left[n]))
            place(n, some, first, size - free)
            if count > some:
                bins.setdefault(free, []).append((first + some, count - some))
            if free > n:
                bins.setdefault(free - n, []).append((first, some))
    return plan


def n_sequences(plan: list[tuple[int, int, int, int, int]]) -> int:
    """How many sequences a plan fills."""
    return max((first + count for _, _, count, first, _ in plan), default=0)


def best_plan(counts: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """The plan with the fewest sequences of all ``SETTINGS``."""
    return min((plan_packing(counts, size, groups, long_share) for groups, long_share in SETTINGS), key=n_sequences)


def _best_pattern(sizes: list[int], available: dict[int, int], size: int) -> list[int]:
    """The longest size and those others that together fill a sequence best."""
    start = max(sizes)
    reached: dict[int, list[int]] = {start: [start]}
    for t in sorted(sizes, reverse=True):
        for total in sorted(reached):
            pattern = reached[total]
            for more in range(1, available[t] - (t == start) + 1):
                if (new := total + more * t) > size:
                    break
                if new not in reached:
                    reached[new] = pattern + [t] * more
    return reached[max(reached)]


def _tokenise(folder: str, size: int, end_id: int, keep_ids: bool):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder).encode
        task = TaskContext.get().partitionId()
        made = [0] * (size + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*encode(text), end_id], "<u4")
                cuts = cut_points(len(ids), size)
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    part = ids[a:b].tobytes()
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), part if keep_ids else None, task, made[b - a]))
                    made[b - a] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(_NUMBERED)
            yield pa.record_batch([pa.array(values, kind.type) for values, kind in zip(columns, _NUMBERED, strict=True)], schema=_NUMBERED)

    return tokenise


def _place(plan: np.ndarray):
    """Look every piece up by length and rank; ``plan`` is sorted by these."""
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(6).to_numpy()
            entry = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            placed = [*batch.columns[:6], pa.array(entry[:, 3] + rank - entry[:, 1]), pa.array(entry[:, 4])]
            yield pa.record_batch(placed, names=[*_PIECES.names, "sequence_id", "offset"])

    return place


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, however many share a length.

    The tasks that made the pieces have numbered their own; each task's
    numbers start where those of the tasks before it end.
    """
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        pieces.groupBy("length", "task")
        .agg(F.count("*").alias("n"))
        .select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    )
    return pieces.join(begins, ["length", "task"]).select(*_PIECES.names, (F.col("begin") + F.col("within")).alias("rank"))


def pack_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 1024,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Cut documents into pieces of at most ``size`` tokens and place them in as few sequences as possible.

    A document is its text's token ids followed by ``end_id``. Longer ones are
    cut into pieces of ``size`` tokens, of which the first may be shorter.
    Returns for each piece where it starts in its document, its length, the
    CRC-32 of its ids, and its place: ``sequence_id`` and ``offset``. With
    ``keep_ids``, ``ids`` holds the piece's tokens as little-endian 32-bit
    numbers, so that a sequence is its pieces' ids joined by offset.

    A null or empty text is a document of one token. Repeated rows and null
    ids are packed like any others, and no table gives an empty result. Other
    columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit("")))
    pieces = materialize(texts.mapInArrow(_tokenise(tokenizer_folder(tokenizer_dir), size, end_id, keep_ids), NUMBERED_SCHEMA), "token-pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    plan = np.array(sorted(best_plan(counts, size)), np.int64).reshape(-1, 5)
    placed = _ranked(pieces).mapInArrow(_place(plan), PLACED_SCHEMA)
    return placed if keep_ids else placed.drop("ids")
