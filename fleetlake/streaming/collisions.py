"""Running collision counts and price increases as collision reports arrive.

The per-(borough, hour) counts are a streaming aggregation whose state lives
in the checkpoint. The aggregate is small (boroughs times 24 hours), so it is
emitted whole each micro-batch, and ``foreachBatch`` turns it into the
current price table and overwrites the published copy. Overwriting with the
complete table is idempotent, so replaying a batch after a restart leaves the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.operators.pricing import rounded_percent, with_crash_hour
from fleetlake.streaming.trips import use_rocksdb_state


def read_crash_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType | None = None
) -> DataFrame:
    """Stream the Parquet files of collision reports (schema from the files unless given)."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def running_counts(crashes: DataFrame) -> DataFrame:
    """Streaming count of collision ids per borough and readable hour."""
    return (
        with_crash_hour(crashes)
        .where(F.col("borough").isNotNull() & F.col("hour").isNotNull())
        .groupBy("borough", "hour")
        .agg(F.count("collision_id").alias("avg_collision_count"))
    )


def price_table_from_counts(counts: DataFrame) -> DataFrame:
    """The price table over a complete set of counts."""
    total = counts.agg(F.sum("avg_collision_count")).scalar()
    return counts.select(
        "borough",
        "hour",
        "avg_collision_count",
        rounded_percent(F.col("avg_collision_count"), total).alias("percent_increase"),
    )


def start_collision_stream(
    crashes: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the price table at ``output`` current with the collision stream."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The counts feed both the total and the rows; keep them for the one
        # write instead of running the micro-batch twice.
        batch.persist()
        try:
            price_table_from_counts(batch).write.mode("overwrite").parquet(output)
        finally:
            batch.unpersist()

    writer = (
        running_counts(crashes)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_collision_counts(spark: SparkSession, crash_path: str, output: str, checkpoint: str) -> DataFrame:
    """Count everything available in the collision stream and return the price table."""
    use_rocksdb_state(spark)
    q = start_collision_stream(read_crash_stream(spark, crash_path), output, checkpoint)
    q.awaitTermination()
    return spark.read.parquet(output)
