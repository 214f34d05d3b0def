"""Feed files whose column types disagree, as one stream.

A file stream reads all files with one schema, and Parquet readers don't turn
one month's bigint into the next month's double. Such files are therefore
landed first: a small stream follows the names of arriving files, and each
batch of them is read by type, cast, and appended to a folder that has one
schema. Feeds whose files agree are streamed as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.sources.feeds import GREEN, YELLOW, FeedSpec, has_mixed_types, read_feed
from fleetlake.streaming.trips import (
    FILES_PER_BATCH,
    read_feed_stream,
    read_layer,
    start_conform_stream,
    start_outlier_stream,
    use_rocksdb_state,
)

_FILES = "path string, modificationTime timestamp, length long, content binary"


def with_schema(feed: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema``, matched by name ignoring case and cast; NULL where ``feed`` lacks one."""
    own = {name.lower(): name for name in feed.columns}
    columns = [F.col(f"`{own[field.name.lower()]}`") if field.name.lower() in own else F.lit(None) for field in schema]
    return feed.select(*(column.cast(field.dataType).alias(field.name) for column, field in zip(columns, schema, strict=True)))


def start_landing(
    spark: SparkSession, spec: FeedSpec, path: str, landed: str, checkpoint: str, schema: StructType, available_now: bool = True
) -> StreamingQuery:
    """Append the files that arrive at ``path`` to the folder ``landed``, cast to ``schema``.

    Only file names pass through this stream, at most ``FILES_PER_BATCH`` at a
    time. A batch that is repeated after a failure may land its rows twice;
    conforming drops them like any other repeated record.
    """

    def land(names: DataFrame, batch_id: int) -> None:
        files = [row.path for row in names.collect()]
        if files:
            with_schema(read_feed(names.sparkSession, spec, *files), schema).write.mode("append").parquet(landed)

    names = spark.readStream.format("binaryFile").schema(_FILES).option("maxFilesPerTrigger", FILES_PER_BATCH).load(path).select("path")
    writer = names.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_feed(spark: SparkSession, spec: FeedSpec, path: str, work: str) -> DataFrame:
    """Stream everything available at ``path``, landing it under ``work`` first if the files' types disagree.

    The choice depends on the files present. Where types may come to differ
    only later, run ``start_landing`` from the beginning.
    """
    if not has_mixed_types(spark, path):
        return read_feed_stream(spark, path)
    schema = read_feed(spark, spec, path).schema
    landed = f"{work}/{spec.name}"
    start_landing(spark, spec, path, landed, f"{landed}-checkpoint", schema).awaitTermination()
    return read_feed_stream(spark, landed, schema=schema)


def stream_conform_trips(
    spark: SparkSession, yellow_path: str, green_path: str, output: str, checkpoint: str
) -> DataFrame:
    """Conform everything available in both feeds and return the layer."""
    use_rocksdb_state(spark)
    typed = f"{checkpoint}-typed"
    yellow, green = stream_feed(spark, YELLOW, yellow_path, typed), stream_feed(spark, GREEN, green_path, typed)
    q = start_conform_stream(yellow, green, output, checkpoint)
    q.awaitTermination()
    return read_layer(spark, output)


def stream_outlier_alerts(
    spark: SparkSession, yellow_path: str, green_path: str, output: str, checkpoint: str
) -> DataFrame:
    """Flag possible fraud in everything available in both feeds and return the alerts."""
    use_rocksdb_state(spark)
    typed = f"{checkpoint}-typed"
    yellow, green = stream_feed(spark, YELLOW, yellow_path, typed), stream_feed(spark, GREEN, green_path, typed)
    q = start_outlier_stream(yellow, green, output, checkpoint)
    q.awaitTermination()
    return read_layer(spark, output)
