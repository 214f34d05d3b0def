"""Removal of lines that recur across documents (menus, licence notes, boilerplate).

Only hashes of lines are moved: they are dealt out by sampled ranges of
(hash, document) and sorted by document and position within a hash, so one
pass over each range sees the document that keeps a line first. What comes
back is a compressed bitmap of kept lines for each document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import SPACES
from fleetlake.llm.rows import keyed_texts
from fleetlake.sources.workspace import materialize

_BLANKS = SPACES.decode()
LINE_SCHEMA = "high long, low long, doc_id long, row_key long, position int"
_LINES = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64()), ("row_key", pa.int64()), ("position", pa.int32())])
DROP_SCHEMA = "high long, low long, doc_id long, row_key long, position int, at_edge boolean"
_DROPS = pa.schema([*_LINES, ("at_edge", pa.bool_())])
BITMAP_SCHEMA = "doc_id long, row_key long, n_lines long, n_dropped long, keep_bitmap binary"


def _line_hashes(least_length: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, positions = bytearray(), [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for position, line in enumerate(text.split("\n")):
                    if len(line) >= least_length and len(key := line.strip(_BLANKS)) >= least_length:
                        digests += xxhash.xxh3_128_digest(key.encode().lower())  # bytes.lower() changes A-Z only
                        rows.append(row)
                        positions.append(position)
            both = np.frombuffer(bytes(digests), np.int64).reshape(-1, 2)
            take = pa.array(rows, pa.int32())
            yield pa.record_batch(
                [pa.array(both[:, 0]), pa.array(both[:, 1]), batch.column(0).take(take), batch.column(2).take(take), pa.array(positions, pa.int32())], schema=_LINES
            )

    return hashes


def _repeats(least_documents: int):
    """Of each line found in enough documents, its places outside the first document; sorted input."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        at_start = True

        def found(table: pa.Table, last: bool) -> pa.RecordBatch:
            nonlocal at_start
            table = table.combine_chunks()
            high, low = (table.column(c).to_numpy() for c in ("high", "low"))
            docs = table.column("doc_id").fill_null(-(1 << 63)).to_numpy()
            new = np.ones(len(high), bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            line = np.cumsum(new) - 1
            other = new.copy()
            other[1:] |= docs[1:] != docs[:-1]
            documents = np.bincount(line, other)
            edge = np.zeros(len(documents), bool)
            edge[0], edge[-1] = at_start, last or len(edge) == 1 and at_start
            at_start = False
            of_first = np.cumsum(other) - np.cumsum(other)[np.flatnonzero(new)][line] == 0
            take = edge[line] | ((documents[line] >= least_documents) & ~of_first)
            out = table.append_column("at_edge", pa.array(edge[line])).filter(pa.array(take))
            return out.combine_chunks()

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if (batch.column(0)[0], batch.column(1)[0]) == (batch.column(0)[-1], batch.column(1)[-1]):
                continue
            table = pa.Table.from_batches(held)
            high, low = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            tail = int(np.argmax((high == high[-1]) & (low == low[-1])))
            whole = table.num_rows - batch.num_rows + tail
            yield from found(table.slice(0, whole), False).to_batches()
            held = [batch.slice(tail)]
        if held:
            yield from found(pa.Table.from_batches(held), True).to_batches()

    return repeats


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps, dropped = [], []
        for n_lines, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            keep = np.ones(n_lines, bool)
            keep[np.array(places or [], np.int64)] = False
            dropped.append(int(n_lines - keep.sum()))
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1) if dropped[-1] else None)
        yield pa.record_batch(
            [batch.column(0), batch.column(1), batch.column(2), pa.array(dropped, pa.int64()), pa.array(maps, pa.binary())],
            names=["doc_id", "row_key", "n_lines", "n_dropped", "keep_bitmap"],
        )


def line_bitmaps(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = 20, least_documents: int = 3
) -> DataFrame:
    """Which lines of each document stay: ``n_lines``, ``n_dropped`` and ``keep_bitmap``.

    Lines end at a newline. Two lines are the same when equal after removing
    white space at both ends and lowering A-Z. A line of at least
    ``least_length`` characters found in at least ``least_documents``
    documents stays only in the document with the largest id that has it.
    ``keep_bitmap`` is a zlib-compressed bit string, one bit for each line,
    and null where every line stays.

    A null or empty text is one empty line. A null id counts as smaller than
    any other. Rows are told apart by ``row_key`` (see ``rows.keyed_texts``);
    exact repeats of a row give one bitmap. Other columns are ignored.
    """
    texts = keyed_texts(documents, id_column, text_column)
    return _line_bitmaps(texts, least_length, least_documents)


def _line_bitmaps(texts: DataFrame, least_length: int, least_documents: int) -> DataFrame:
    order = ["high", "low", F.col("doc_id").desc_nulls_last()]
    hashes = materialize(texts.select(F.col("doc_id").cast("long"), "text", "row_key").mapInArrow(_line_hashes(least_length), LINE_SCHEMA), "line-hashes")
    drops = materialize(
        hashes.repartitionByRange(*order, "row_key", "position").sortWithinPartitions(*order, "row_key", "position").mapInArrow(_repeats(least_documents), DROP_SCHEMA),
        "line-repeats",
    )
    document = F.coalesce("doc_id", F.lit(-(1 << 63)))
    owners = (  # at most two lines for each range
        drops.where("at_edge")
        .groupBy("high", "low")
        .agg(F.max(document).alias("owner"), F.count_distinct(document).alias("documents"))
    )
    decided = drops.join(F.broadcast(owners), ["high", "low"], "left").where(
        ~F.col("at_edge") | ((F.col("documents") >= least_documents) & (document != F.col("owner")))
    )
    places = decided.groupBy("row_key").agg(F.collect_set("position").alias("places"))
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return (
        texts.select("doc_id", "row_key", lines.cast("long").alias("n_lines"))
        .dropDuplicates(["row_key"])
        .join(places, "row_key", "left")
        .select("doc_id", "row_key", "n_lines", "places")
        .mapInArrow(_bitmaps, BITMAP_SCHEMA)
    )


def _kept_lines(text: str, bitmap: bytes | None) -> str:
    if bitmap is None:
        return text
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
    return "\n".join(line for line, stays in zip(lines, keep, strict=True) if stays)


def drop_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = 20, least_documents: int = 3
) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every document.

    One row for each row of ``documents``; see ``line_bitmaps`` for the rule.
    """
    texts = keyed_texts(documents, id_column, text_column)
    bitmaps = _line_bitmaps(texts, least_length, least_documents)
    kept_lines = F.udf(_kept_lines, "string", useArrow=True)
    return texts.join(bitmaps.drop("doc_id"), "row_key").select(
        "doc_id", "row_key", "n_lines", "n_dropped", F.when(F.col("n_dropped") > 0, kept_lines("text", "keep_bitmap")).otherwise(F.col("text")).alias("text")
    )
