"""Exact deduplication of documents by sorting their contents.

Sampled splitters deal the documents out into ranges of content, Spark's
external sort places equal texts side by side, and comparing neighbours in
full finds the groups. The splitters end in the document's id, so a group of
copies of any size is spread over several ranges; only groups that touch the
edge of a range are completed afterwards, again by their whole text, and there
are at most two of those for each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.sinks import session_settings
from fleetlake.sources.workspace import materialize

GROUP_SCHEMA = "doc_id long, text_sha256 string, keep_id long, group_size long, edge long, edge_text string"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("edge", pa.int64()), ("edge_text", pa.string())]
)
#: Texts sampled for each range. They pass through the driver whole, so there are fewer than Spark's 100.
SAMPLES = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"}


def _edge(number: int, text: str, size: int, rows: int) -> list[pa.Array]:
    """Columns ``edge`` and ``edge_text`` of ``rows`` rows, whose first ``size`` are the group at an edge; its text is given once."""
    return [
        pa.concat_arrays([pa.repeat(pa.scalar(number, pa.int64()), size), pa.nulls(rows - size, pa.int64())]),
        pa.concat_arrays([pa.array([text], pa.string()), pa.nulls(rows - 1, pa.string())]),
    ]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group equal neighbours; input sorted by content, then from the largest id down.

    The groups at the two edges of the range get a number and their text.
    """
    first_edge = 2 * TaskContext.get().partitionId()
    ids: list[pa.Array] = []  # of the group that is still open
    text = digest = None
    at_start = True

    def closed(edge: int | None) -> pa.RecordBatch:
        all_ids = pa.concat_arrays(ids)
        n = len(all_ids)
        edges = [pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())] if edge is None else _edge(edge, text, n, n)
        return pa.record_batch([all_ids, pa.repeat(digest, n), pa.repeat(all_ids[0], n), pa.repeat(n, n).cast(pa.int64()), *edges], schema=_ARROW)

    for batch in batches:
        if not batch.num_rows:
            continue
        doc_ids, texts, digests = (batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", "text", "text_sha256"))
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = text is None or texts[0].as_py() != text
        cuts = np.flatnonzero(new)
        ids.append(doc_ids[: cuts[0]] if len(cuts) else doc_ids)
        if not len(cuts):
            continue
        if text is not None:
            yield closed(first_edge if at_start else None)
            at_start = False
        if len(cuts) > 1:  # groups that begin and end inside this batch
            sizes = np.diff(cuts)
            part = slice(cuts[0], cuts[-1])
            keep = doc_ids.take(pa.array(np.repeat(cuts[:-1], sizes)))
            n = len(keep)
            edges = _edge(first_edge, texts[0].as_py(), int(sizes[0]), n) if at_start else [pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())]
            yield pa.record_batch([doc_ids[part], digests[part], keep, pa.array(np.repeat(sizes, sizes)), *edges], schema=_ARROW)
            at_start = False
        ids, text, digest = [doc_ids[int(cuts[-1]) :]], texts[int(cuts[-1])].as_py(), digests[int(cuts[-1])].as_py()
    if text is not None:
        yield closed(first_edge + 1)


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document: the copy that stays, how many copies there are, and the text's digest.

    Texts are equal when identical byte for byte; a null text counts as
    empty. Of equal texts the row with the largest id stays (``keep_id``);
    a null id is smaller than any other, and of repeated ids each row is
    marked as kept. An empty table gives an empty result; other columns of
    ``documents`` are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    order = ["text", F.col("doc_id").desc_nulls_last()]
    with session_settings(documents.sparkSession, SAMPLES):
        groups = materialize(texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_groups, GROUP_SCHEMA), "exact-groups")
    edges = (  # at most two rows for each range
        groups.where("edge_text IS NOT NULL")
        .groupBy("edge_text")
        .agg(F.collect_list("edge").alias("edges"), F.max("keep_id").alias("edge_keep"), F.sum("group_size").alias("edge_size"))
        .select(F.explode("edges").alias("edge"), "edge_keep", "edge_size")
    )
    joined = groups.drop("edge_text").join(F.broadcast(edges), "edge", "left")
    keep = F.when(F.col("edge").isNotNull(), F.col("edge_keep")).otherwise(F.col("keep_id"))
    size = F.coalesce("edge_size", "group_size")
    return joined.select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )
