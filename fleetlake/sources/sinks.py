"""Writers of the trip layers and exports.

Layers are replaced whole with a static overwrite, except
``replace_partitions``, which overwrites only the partitions present in the
new rows. Unless the rows are dealt by partition already (``write_dealt``),
partitioned writes are preceded by an adaptive ``rebalance`` on
the partition columns: each write task then holds rows of one partition, so
a month of data lands in a few large files instead of one small file per
task, and a dominant partition (the yellow feed) is split by adaptive
execution rather than left to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the whole dataset at ``path``, partitioned by ``by``."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


#: Once a task of ``write_dealt`` has files of so many partitions open, it sorts the rest of its rows by partition.
OPEN_PARTITIONS = 16


def write_dealt(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the dataset at ``path``, partitioned by ``by``, whose rows the tasks already hold by partition.

    No row changes its task, and rows are written as they come instead of
    being gathered and sorted once more. Give them in order of time: files are
    smaller then, and readers can skip parts of them.
    """
    with session_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_PARTITIONS)}):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    Every other partition folder is left as it is.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_split(df: DataFrame, path: str, by: str, values: int) -> None:
    """Replace the dataset at ``path``, partitioned by ``by`` with at most ``values`` values.

    Each task keeps one open file per value instead of sorting its rows by
    ``by`` first, which is the right trade for a handful of values. Spark goes
    over to sorting once as many files are open as it is allowed, so it is
    allowed one more.
    """
    with session_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(values + 1)}):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by).parquet(path)


def write_flat(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned dataset at ``path``; every column stays in the files."""
    df.write.mode("overwrite").parquet(path)


#: How an export writes NULL.
CSV_NULL = "\\N"


def _mark_text(df: DataFrame, mark: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: mark(F.col(f"`{name}`")) for name in texts})


def unescape_text(df: DataFrame) -> DataFrame:
    """Take away the backslash that ``write_csv`` puts before text that begins with one."""
    return _mark_text(df, lambda text: F.when(text.startswith("\\\\"), F.substring(text, F.lit(2), F.length(text))).otherwise(text))


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Replace a CSV export at ``path`` with a header row.

    ``header`` renames the columns for display (names may hold spaces).
    Fields holding a comma, quote or line break are double-quoted, quotes
    doubled. Text is kept as given, with its blanks. NULL is written as
    CSV_NULL; text that begins with a backslash gets another one, so that none
    is taken for NULL (``unescape_text`` undoes this). Read such files with
    ``multiLine``.
    """
    escaped = _mark_text(df, lambda text: F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text))
    out = escaped.toDF(*header) if header is not None else escaped
    (
        out.write.mode("overwrite")
        .options(header=True, quote='"', escape='"', nullValue=CSV_NULL)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
