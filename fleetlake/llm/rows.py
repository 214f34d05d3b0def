"""Rows of documents: which one a result belongs to, and how Python code hands them back."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``doc_id``, ``text`` (null becomes empty) and ``row_key`` of every document.

    ``row_key`` hashes id and text, so that rows with a repeated id but other
    text are told apart, while exact repeats of a row share their results.
    Any other column of ``documents`` is left out.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
        F.xxhash64(F.col(id_column), text).alias("row_key"),
    )


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    """Gather rows into Arrow batches of ``size``."""
    while some := list(itertools.islice(rows, size)):
        yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)
