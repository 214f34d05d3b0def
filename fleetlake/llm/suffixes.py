"""Removal of long byte strings that occur more than once, within or across documents.

Fingerprints find the stretches that recur. Stretches that are copies of each
other need no more work; the distinct ones that remain are joined and put in
suffix order, in which strings with a common beginning are neighbours.

The suffix order comes from two-stage sorting: only suffixes smaller than
their successor are sorted directly, and a scan over the first-byte buckets
then puts every other suffix in its place, since its order follows from that
of its successor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import byte_values, covered
from fleetlake.llm.phrases import _VERDICTS
from fleetlake.llm.rows import keyed_texts
from fleetlake.llm.stretches import distinct_contents, recurring_stretches, removed_ranges, shared_windows

SHARD_BYTES = 1 << 20
_BYTE_VALUES = byte_values(False, b"")
#: Ends each string; UTF-8 never has this byte.
END = b"\xff"


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later."""
    steps = np.append(np.sign(text[1:].astype(np.int16) - text[:-1]), -1)  # the last is larger than nothing
    places = np.where(steps != 0, np.arange(len(text)), len(text))
    return steps[np.minimum.accumulate(places[::-1])[::-1]] > 0


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in the order of their first ``depth`` bytes."""
    data, small = text.tobytes(), smaller_than_successor(text)
    direct = np.array(sorted(np.flatnonzero(small).tolist(), key=lambda i: data[i : i + depth]), np.int64)
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    order = []

    def induce(placed: np.ndarray, own: int) -> np.ndarray:
        """Deal the larger predecessors of placed suffixes out to their buckets; return those of this bucket."""
        before = placed[placed > 0] - 1
        before = before[~small[before]]
        first = text[before]
        later = before[first > own]
        if len(later):
            byte = text[later]
            by_byte = np.argsort(byte, kind="stable")
            later, byte = later[by_byte], byte[by_byte]
            cuts = np.flatnonzero(np.append(True, byte[1:] != byte[:-1]))
            for part, b in zip(np.split(later, cuts[1:]), byte[cuts].tolist(), strict=True):
                waiting[b].append(part)
        return before[first == own]

    for byte in range(256):
        placed = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(placed):
            order.append(placed)
            placed = induce(placed, byte)
        sorted_ones = direct[edges[byte] : edges[byte + 1]]
        order.append(sorted_ones)
        induce(sorted_ones, byte)
    return np.concatenate(order)


def repeated_starts(strings: list[bytes], width: int) -> list[np.ndarray]:
    """For each string where those ``width`` bytes start that any string has at another place too."""
    data = END.join(strings) + END
    begins = np.cumsum([0, *(len(s) + 1 for s in strings)])
    text = np.frombuffer(data, np.uint8)
    left = np.repeat(begins[1:], np.diff(begins)) - 1 - np.arange(len(text))
    order = suffix_order(text, width)
    order = order[left[order] >= width]
    starts = order.tolist()
    common = np.array([data[i : i + width] == data[j : j + width] for i, j in zip(starts, starts[1:], strict=False)], bool)
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][common]] = True
    repeated[order[1:][common]] = True
    return [np.flatnonzero(repeated[a : b - 1]) for a, b in zip(begins[:-1], begins[1:], strict=True)]


def _compare(width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0

        def verdicts() -> pa.RecordBatch:
            rows = []
            for (core, content, _), starts in zip(held, repeated_starts([body for *_, body in held], width), strict=True):
                if len(starts):
                    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
                    rows.append((core, content, [{"first": int(run[0]), "last": int(run[-1]) + 1} for run in np.split(starts, cuts)]))
            held.clear()
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            return pa.record_batch([pa.array(c, kind.type) for c, kind in zip(columns, _VERDICTS, strict=True)], schema=_VERDICTS)

        for batch in batches:
            for core, content, body in zip(*(batch.column(i).to_pylist() for i in (0, 1, 4)), strict=True):
                if held and held[-1][:2] == (core, content):
                    continue  # the same stretch of a repeated row
                if size >= SHARD_BYTES and held[-1][0] != core:
                    yield verdicts()
                    size = 0
                held.append((core, content, body))
                size += len(body)
        if held:
            yield verdicts()

    return compare


def _kept_bytes(text: str, removed: list | None) -> tuple[int, int, int, str, bytes | None]:
    data = text.encode()
    if not removed:
        return len(data), 0, 0, hashlib.sha256(data).hexdigest(), None
    gone = covered(len(data), np.array([r["first"] for r in removed]), np.array([r["last"] for r in removed]))
    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept


def drop_repeated_bytes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 400, most_contents: int = 500) -> DataFrame:
    """Remove every byte inside a string of ``width`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes. Strings may overlap and are judged on the
    input, and they never cross documents. Returns one row for each row of
    ``documents``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), the digest ``kept_sha256`` of the remaining bytes
    and ``kept``, these bytes, or null where the whole text stays.

    Repeated rows are copies of each other, so what they share is removed from
    all of them. A null or empty text has no bytes. Ids may be null or repeated.
    """
    texts = keyed_texts(documents, id_column, text_column)
    recurring = recurring_stretches(texts, lambda data, begins: (_BYTE_VALUES[data], begins), width, gram=32, cell=64)
    contents = distinct_contents(recurring)
    decided = shared_windows(contents, texts, _byte_reader, width, _compare(width), False, most_contents)
    removed = removed_ranges(recurring, decided, F.col("copies") > 1, width)
    keep = F.udf(_kept_bytes, "struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string,kept:binary>", useArrow=True)
    return texts.join(removed, "row_key", "left").select("doc_id", keep("text", "removed").alias("kept")).select("doc_id", "kept.*")


def _byte_reader(text: str):
    """Reads strings of a text by byte: (first byte, number of bytes)."""
    data = text.encode()
    return lambda first, count: data[first : first + count]
