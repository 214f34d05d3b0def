"""Finding long passages that occur more than once, without moving all of the text.

A passage is a window of ``width`` units (bytes or words). Every window picks
an anchor: the stretch of ``gram`` units inside it with the least hash. Equal
windows pick the same anchor at the same offset wherever they occur, so
neighbouring windows with one anchor travel together as a *stretch*: two
fingerprints and a position. Only stretches that meet another one with the
same core are looked at again, and the text is fetched once for each distinct
content among those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.arrays import _DOWN, _UP, PIECE, mix, slices, sliding_minimum, utf8
from fleetlake.sources.workspace import materialize

_STRETCHES = pa.schema(
    [("core", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("row_key", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())]
)
STRETCH_SCHEMA = "core long, content long, doc_id long, row_key long, first int, windows int"
BODY_SCHEMA = "core long, content long, copies long, least_doc long, body binary, hashes array<long>"
_BODIES = pa.schema(
    [("core", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("least_doc", pa.int64()), ("body", pa.binary()), ("hashes", pa.list_(pa.int64()))]
)
RANGES = "array<struct<first:int,last:int>>"
VERDICT_SCHEMA = f"core long, content long, shared {RANGES}"
_POSITION = np.uint64((1 << 31) - 1)

#: From the bytes of many texts and where each begins: a value for each unit, and each text's first unit.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def stretches_of(values: np.ndarray, firsts: np.ndarray, width: int, gram: int, cell: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, core and content of every stretch.

    A stretch has at most ``cell`` windows, and its core is what they have in
    common; ``cell`` is at most ``width - gram + 1``.
    """
    whole = np.zeros(len(values), bool)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        whole[a : max(a, b - width + 1)] = True
    found = []
    step = PIECE - width
    for a in range(0, len(values) - width + 1, step):
        part = values[a : a + step + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[: len(part)], out=sums[1:])
        grams = mix((sums[gram:] - sums[:-gram]) * _DOWN[: len(part) + 1 - gram])
        ranked = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        anchors = (sliding_minimum(ranked, width - gram + 1) & _POSITION).astype(np.int64)
        windows = np.flatnonzero(whole[a : a + len(anchors)])
        if not len(windows):
            continue
        anchors = anchors[windows]
        cells = (anchors - windows) // cell
        new = np.ones(len(windows), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (cells[1:] != cells[:-1]) | (windows[1:] != windows[:-1] + 1)
        heads = np.flatnonzero(new)
        counts = np.diff(np.append(heads, len(windows)))
        lo, hi = windows[heads], windows[heads] + counts - 1 + width
        core = anchors[heads] - cells[heads] * cell
        core_end = core - cell + 1 + width
        found.append(
            (lo + a, counts, mix((sums[core_end] - sums[core]) * _DOWN[core] + cells[heads].astype(np.uint64)), mix((sums[hi] - sums[lo]) * _DOWN[lo]))
        )
    if not found:
        return (np.zeros(0, np.int64),) * 5
    lo, counts, core, content = (np.concatenate(columns) for columns in zip(*found, strict=True))
    text = np.searchsorted(firsts, lo, "right") - 1
    return text, lo - firsts[text], counts, core.view(np.int64), content.view(np.int64)


def _find(units: Units, width: int, gram: int, cell: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, first, windows, core, content = stretches_of(*units(*utf8(batch.column(1))), width, gram, cell)
            take = pa.array(text)
            columns = [pa.array(core), pa.array(content), batch.column(0).take(take), batch.column(2).take(take)]
            yield pa.record_batch([*columns, pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))], schema=_STRETCHES)

    return find


def _with_a_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose core occurs again; input sorted by core."""
    held: pa.RecordBatch | None = None  # the last row so far
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
        core = rows.column(0).to_numpy()
        equal = core[1:] == core[:-1]
        keep = np.append(equal, False)
        keep[1:] |= equal
        keep[0] |= core[0] == before
        before = core[-2] if len(core) > 1 else before
        yield from rows.slice(0, len(core) - 1).filter(pa.array(keep[:-1])).to_batches()
        held = rows.slice(len(core) - 1).to_batches()[0]
    if held is not None and held.column(0)[0].as_py() == before:
        yield held


def recurring_stretches(texts: DataFrame, units: Units, width: int, gram: int, cell: int) -> DataFrame:
    """Stretches of ``texts`` (doc_id, text, row_key) whose core occurs at least twice."""
    found = texts.select(F.col("doc_id").cast("long"), "text", "row_key").mapInArrow(_find(units, width, gram, cell), STRETCH_SCHEMA)
    return materialize(found.repartition("core").sortWithinPartitions("core").mapInArrow(_with_a_neighbour, STRETCH_SCHEMA), "recurring-stretches")


def distinct_contents(recurring: DataFrame) -> DataFrame:
    """Each content once: its copies, the least document that has it, one place to read it, and how many contents share its core."""
    least = F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("least_doc")
    place = F.min(F.struct("row_key", "first", "windows")).alias("place")
    contents = recurring.groupBy("core", "content").agg(F.count("*").alias("copies"), least, place)
    per_core = contents.groupBy("core").agg(F.count("*").alias("contents"))
    return materialize(contents.join(per_core, "core"), "stretch-contents")


def _read(body_of: Callable[[str], Callable[[int, int], bytes]], width: int, most_contents: int):
    """Fetch the wanted stretches of each text; crowded cores get a hash for each window instead."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                body = body_of(text)
                for w in wanted:
                    crowded = w["contents"] > most_contents
                    hashes = [xxhash.xxh3_64_intdigest(body(w["first"] + i, width)) - (1 << 63) for i in range(w["windows"])] if crowded else None
                    whole = None if crowded else body(w["first"], w["windows"] + width - 1)
                    rows.append((w["core"], w["content"], w["copies"], w["least_doc"], whole, hashes))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_BODIES)
            yield pa.record_batch([pa.array(c, kind.type) for c, kind in zip(columns, _BODIES, strict=True)], schema=_BODIES)

    return read


def shared_windows(
    contents: DataFrame, texts: DataFrame, body_of: Callable[[str], Callable[[int, int], bytes]], width: int, compare, from_smaller: bool, most_contents: int
) -> DataFrame:
    """Contents with the ranges of their windows that other contents have too, as ``shared``.

    With ``from_smaller`` only windows count that a document with a smaller id
    has. ``compare`` finds them among the contents of many cores, sorted by
    core. A core with more than ``most_contents`` contents (the rim of a very
    common passage) doesn't go to one task; its windows are grouped by hash.
    """
    wanted = F.struct("core", "content", "copies", "least_doc", "contents", "place.first", "place.windows")
    open_contents = contents.where("contents > 1")
    places = open_contents.groupBy(F.col("place.row_key").alias("row_key")).agg(F.collect_list(wanted).alias("wanted"))
    bodies = materialize(texts.join(places, "row_key").select("text", "wanted").mapInArrow(_read(body_of, width, most_contents), BODY_SCHEMA), "stretch-bodies")
    compared = bodies.where("body IS NOT NULL").repartition("core").sortWithinPartitions("core", "content").mapInArrow(compare, VERDICT_SCHEMA)
    windows = bodies.where("hashes IS NOT NULL").dropDuplicates(["core", "content"]).select("core", "content", "least_doc", F.posexplode("hashes").alias("at", "hash"))
    others = windows.groupBy("hash").agg(F.count("*").alias("holders"), F.min("least_doc").alias("first_doc")).where("holders > 1")
    shared = windows.join(others, "hash").where("first_doc < least_doc" if from_smaller else "true")
    crowded = shared.groupBy("core", "content").agg(F.collect_list(F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("last"))).alias("shared"))
    return contents.drop("place").join(compared.unionByName(crowded), ["core", "content"], "left")


def removed_ranges(recurring: DataFrame, decided: DataFrame, whole: F.Column, width: int) -> DataFrame:
    """For each ``row_key`` the ranges of units to remove: all of a stretch where ``whole`` holds, else its shared windows."""
    joined = recurring.join(decided, ["core", "content"])
    everything = F.array(F.struct(F.lit(0).alias("first"), F.col("windows").alias("last")))
    ranges = F.explode(F.when(whole, everything).otherwise(F.col("shared"))).alias("range")
    return (
        joined.select("row_key", "first", ranges)
        .select("row_key", F.struct((F.col("first") + F.col("range.first")).alias("first"), (F.col("first") + F.col("range.last") + width - 1).alias("last")).alias("range"))
        .groupBy("row_key")
        .agg(F.collect_set("range").alias("removed"))
    )
