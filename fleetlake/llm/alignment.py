"""Alignment of the tokens that two tokenizers make of one text.

Both cover the same bytes, so wherever a token of each ends at the same byte
the text can be cut, and the tokens between two cuts say the same. The ends of
each side's tokens are kept in a dictionary from byte to token; the keys that
both have are the cuts. Counted over a corpus, the tokens that end together
show which token of one vocabulary stands for which of the other, e.g. to carry
embeddings or distilled probabilities over.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.arrays import slices
from fleetlake.llm.rows import record_batches
from fleetlake.llm.tokens import encoder, piece_encoder, tokenizer_folder
from fleetlake.sources.workspace import materialize

ALIGNED_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
_ALIGNED = pa.schema([("doc_id", pa.int64()), *((name, pa.list_(pa.int32())) for name in ("a_ids", "b_ids", "a_cuts", "b_cuts"))])
#: ``links`` holds both ids of a pair in one number, ``times`` how often the document links it.
_COUNTED_SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>"
_COUNTED = pa.schema(
    [*((name, pa.int64()) for name in ("row", "doc_id", "n_a", "n_b", "n_groups")), ("groups_sha256", pa.string()), ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)
_B_BITS = 32


def ends(parts: list[bytes]) -> dict[int, int]:
    """From the byte at which each token ends to how many tokens there are up to it."""
    return dict(zip(itertools.accumulate(map(len, parts)), itertools.count(1)))


def align(text: str, folder: str) -> tuple[list[int], list[int], list[int], list[int]]:
    """Ids of both tokenizers for a space and the text, and how many of each come before every cut.

    All are empty if the text is, or if a tokenizer changes it.
    """
    a, b = encoder(folder), piece_encoder(folder)
    covered = b" " + text.encode()
    if text:
        a_ids, b_ids = a.encode_literally(" " + text), b.encode_literally(text)
        a_parts, b_parts = list(map(a.pieces.__getitem__, a_ids)), list(map(b.pieces.__getitem__, b_ids))
        if b"".join(a_parts) == covered == b"".join(b_parts):
            a_ends, b_ends = ends(a_parts), ends(b_parts)
            common = sorted(a_ends.keys() & b_ends.keys())
            return a_ids, b_ids, list(map(a_ends.__getitem__, common)), list(map(b_ends.__getitem__, common))
    return [], [], [], []


def _alignments(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple]:
    for batch in slices(batches, "text"):
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            yield doc_id, *align(text, folder)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long"), F.coalesce(text_column, F.lit("")).alias("text"))


def align_tokens(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenizers' ids for every document, and the cuts at which they agree.

    ``a_ids`` are of the byte-level vocabulary and ``b_ids`` of the pieces;
    the n-th group of tokens that say the same ends before the tokens numbered
    ``a_cuts[n]`` and ``b_cuts[n]``. Null and empty texts, and those that a
    tokenizer changes, have no tokens. Names of special tokens are plain text.
    Repeated rows and null ids are aligned like any others; other columns are
    ignored.
    """
    folder = tokenizer_folder(tokenizer_dir)
    return _texts(documents, id_column, text_column).mapInArrow(lambda batches: record_batches(_alignments(batches, folder), _ALIGNED), ALIGNED_SCHEMA)


def _counted(folder: str):
    """One row for each document: its groups' digest and the pairs of tokens that end together."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        numbers = itertools.count(TaskContext.get().partitionId() << 40)
        names = [str(i) for i in range(max(len(encoder(folder).pieces), len(piece_encoder(folder).pieces)))]
        for doc_id, a_ids, b_ids, a_cuts, b_cuts in _alignments(batches, folder):
            a_names, b_names = list(map(names.__getitem__, a_ids)), list(map(names.__getitem__, b_ids))
            groups = [
                f"{a_names[i - 1]}|{b_names[j - 1]}" if i - a == 1 == j - b else f"{','.join(a_names[a:i])}|{','.join(b_names[b:j])}"
                for a, b, i, j in zip([0, *a_cuts], [0, *b_cuts], a_cuts, b_cuts)
            ]
            links = Counter([(a_ids[i - 1] << _B_BITS) + b_ids[j - 1] for i, j in zip(a_cuts, b_cuts)])
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
            yield next(numbers), doc_id, len(a_ids), len(b_ids), len(groups), digest, list(links), list(links.values())

    return lambda batches: record_batches(rows(batches), _COUNTED)


def alignment_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """For each document, how well its links agree with those of the whole corpus.

    A link is a pair of tokens, one of each tokenizer, that end at the same
    byte; its count is how often the corpus links these two ids. ``n_best``
    is the number of links than which their piece has none more frequent in
    the corpus, and ``count_sum`` the sum of the links' counts.
    ``groups_sha256`` is of the groups' ids (``a1,a2|b1;a3|b2,b3``). Odd
    texts and rows are treated as by ``align_tokens``.
    """
    texts = _texts(documents, id_column, text_column)
    counted = materialize(texts.mapInArrow(_counted(tokenizer_folder(tokenizer_dir)), _COUNTED_SCHEMA), "token-links")
    links = counted.select("row", F.explode(F.arrays_zip("links", "times")).alias("link")).select("row", F.col("link.links").alias("link"), F.col("link.times").alias("times"))
    counts = links.groupBy("link").agg(F.sum("times").alias("count"))
    of_piece = Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << _B_BITS) - 1)))
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    ranked = materialize(counts.withColumn("best", F.col("count") == F.max("count").over(of_piece)), "link-counts")
    sums = links.join(ranked, "link").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return counted.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *totals, "groups_sha256")
