"""Search for benchmark passages in documents with a Wu-Manber multi-pattern search.

The unit is a word instead of a byte. The last two words of the search window
look up how far the window may move on without missing a pattern; where that
is zero, the bucket of those two words lists the patterns that end so, and the
words are compared directly. Documents are only read, never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.rows import keyed_texts

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

HIT_SCHEMA = "doc_id long, row_key long, n_words long, hits array<struct<first:int,last:int>>, items array<string>"



def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words (ASCII letters and digits, and anything beyond ASCII) of a text."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class WuManber:
    """Finds patterns of one length, given as tuples of words, in a list of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[int]], length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[tuple[bytes, ...], list[int]]]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            self.buckets.setdefault(pattern[-self.block :], {}).setdefault(pattern[0], []).append((pattern, items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Start and items of every occurrence."""
        length, block, furthest, shift = self.length, self.block, self.furthest, self.shift
        end, count = length, len(words)
        while end <= count:
            last = tuple(words[end - block : end])
            move = shift.get(last, furthest)
            if move:
                end += move
                continue
            start = end - length
            for pattern, items in self.buckets[last].get(words[start], ()):
                if tuple(words[start:end]) == pattern:
                    yield start, items
                    break
            end += 1


def compile_windows(items: Iterable[tuple[str, str | None]], window: int) -> tuple[list[str], list[WuManber]]:
    """Names of the items, and a searcher for each window length that occurs."""
    names, by_length = [], {}
    for name, text in items:
        words = words_of(text)
        if not words:
            continue
        length = min(window, len(words))
        for start in range(len(words) - length + 1):
            found = by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), [])
            if not found or found[-1] != len(names):
                found.append(len(names))
        names.append(name)
    return names, [WuManber(patterns, length) for length, patterns in sorted(by_length.items())]


def _search(names: list[str], searchers: list[WuManber]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, found = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                stretches: list[dict] = []
                items: set[int] = set()
                for searcher in searchers:
                    for start, which in searcher.search(words):
                        if stretches and stretches[-1]["first"] <= start <= stretches[-1]["last"]:
                            stretches[-1]["last"] = max(stretches[-1]["last"], start + searcher.length)
                        else:
                            stretches.append({"first": start, "last": start + searcher.length})
                        items.update(which)
                counts.append(len(words))
                hits.append(stretches)
                found.append([names[i] for i in items])
            stretch = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(hits, stretch), pa.array(found, pa.list_(pa.string()))],
                names=["doc_id", "row_key", "n_words", "hits", "items"],
            )

    return search


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of at most ``block_chars`` characters, or one longer item."""
    block, size = [], 0
    for name, text in benchmark.select(F.col(item_column).cast("string"), text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append(("" if name is None else name, text))
        size += len(text)
    if block:
        yield block


def _summary(n_words: int, hits: list, items: list) -> tuple:
    covered = np.zeros(n_words, bool)
    for hit in hits:
        covered[hit["first"] : hit["last"]] = True
    names = sorted(set(items))
    return int(covered.sum()), len(names), hashlib.sha256(",".join(names).encode()).hexdigest()


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    least_share: float = 0.05,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter. ``n_hit`` counts the document's words inside any occurrence
    of a window, ``items`` names the items that have one, and a document is
    ``contaminated`` when hit words make up ``least_share`` of it or more.

    Null or empty texts have no words and match nothing; an item that is
    repeated counts once for its id. One row for each row of ``documents``,
    whose other columns are ignored. The benchmark is read in blocks of
    ``block_chars`` characters, and each block is held against all documents,
    so that no task holds more than one block.
    """
    texts = keyed_texts(documents, id_column, text_column).select(F.col("doc_id").cast("long"), "text", "row_key")
    parts = [
        texts.mapInArrow(_search(*compile_windows(block, window)), HIT_SCHEMA)
        for block in _blocks(benchmark, item_column, item_text_column, block_chars)
    ] or [texts.mapInArrow(_search([], []), HIT_SCHEMA)]
    found = parts[0]
    if len(parts) > 1:
        for i, part in enumerate(parts[1:], 1):
            once = part.dropDuplicates(["row_key"]).select("row_key", F.col("hits").alias(f"hits_{i}"), F.col("items").alias(f"items_{i}"))
            found = found.join(once, "row_key").select(
                "doc_id", "row_key", "n_words", F.concat("hits", f"hits_{i}").alias("hits"), F.concat("items", f"items_{i}").alias("items")
            )
    blank = F.struct(F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), F.sha2(F.lit(""), 256).alias("items_sha256"))
    summarise = F.udf(_summary, "struct<n_hit:long,n_items:long,items_sha256:string>", useArrow=True)
    summary = F.when(F.size("hits") > 0, summarise("n_words", "hits", "items")).otherwise(blank)
    return found.withColumn("summary", summary).select(
        "doc_id",
        "row_key",
        "n_words",
        "summary.n_hit",
        "summary.n_items",
        "summary.items_sha256",
        ((F.col("summary.n_hit") > 0) & (F.col("summary.n_hit") >= F.lit(least_share).cast("decimal(10,6)") * F.col("n_words"))).alias("contaminated"),
        F.array_sort(F.array_distinct("items")).alias("items"),
    )
