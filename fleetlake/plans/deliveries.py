"""Load delivery files into the conformed trip layer, skipping what it already holds.

Vendors deliver a file for each month, and deliveries overlap: late trips come
again, and so do whole files. Column types differ between files. A record is
new if no earlier file and no partition of the layer has one that is equal in
every value the layer keeps (nulls equal, 1 equal to 1.0).

However many files are given, they are loaded in one go: one grouping over
their records and the layer's partitions that they fall into finds the first
file of every record. Each load is recorded. A load that broke off is simply
repeated, as records that got into the layer are skipped then.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.conform import conformed_columns
from fleetlake.plans.etl import read_conformed
from fleetlake.schemas import CONFORMED_PARTITIONS, TRIP_COLUMN_NAMES
from fleetlake.sources.feeds import FeedSpec, resolve_columns
from fleetlake.sources.workspace import materialize

LOAD_SCHEMA = "feed string, file string, rows_read long, rows_loaded long, rows_skipped long"


def read_deliveries(spark: SparkSession, spec: FeedSpec, files: Sequence[str]) -> DataFrame:
    """Conformed records of all files with ``delivery``, the number of the file in the given order.

    Raises ``MissingFeedColumns`` before any record is read if a file lacks a
    required column.
    """
    alike: dict[str, list[str]] = {}
    places = []
    for number, file in enumerate(files):
        raw = spark.read.parquet(file)
        resolve_columns(raw, spec)
        alike.setdefault(raw.schema.json(), []).append(file)
        places += [(path, number) for path in raw.inputFiles()]
    parts = []
    for schema, members in alike.items():  # files of one schema are one scan
        raw = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*members)
        parts.append(raw.select(*conformed_columns(raw, spec), F.input_file_name().alias("path")))
    numbers = spark.createDataFrame(places, "path string, delivery int")
    # Trips stay where they are read: joined by path in a shuffle, each file would pass through one task.
    numbered = reduce(DataFrame.union, parts).join(F.broadcast(numbers), "path", "left")
    unknown = F.raise_error(F.concat(F.lit("no delivery has the file "), "path")).cast("int")
    return numbered.withColumn("delivery", F.coalesce("delivery", unknown)).drop("path")


def _stored(spark: SparkSession, spec: FeedSpec, layer: str) -> DataFrame | None:
    """The feed's trips in the layer, or nothing before its first load."""
    try:
        trips = read_conformed(spark, layer).where(F.col("taxi_type") == spec.name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if trips.isEmpty() else trips


def _in_months_of(layer: DataFrame, months: list[tuple[int | None, int | None]]) -> DataFrame:
    """The layer's partitions of these (year, month) values, which may be null."""
    wanted = [F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)) for year, month in months]
    return layer.where(reduce(lambda a, b: a | b, wanted, F.lit(False)))


def _first_deliveries(trips: DataFrame) -> DataFrame:
    """Each different trip once, with the first delivery that has it.

    Nearly all trips differ, so they are dealt out before they are grouped: a
    task then holds its share of them instead of everything that it reads.
    """
    dealt = trips.repartition("pickup_datetime", "dropoff_datetime", "pulocationid")
    return dealt.groupBy(*TRIP_COLUMN_NAMES).agg(F.min("delivery").alias("delivery"))


def load_deliveries(spark: SparkSession, spec: FeedSpec, files: Sequence[str], layer: str) -> DataFrame:
    """Append the new records of ``files`` to the layer and return what became of each file.

    Files count in the given order: a record in several of them is loaded from
    the first. The layer at ``layer`` (partitioned by year, month and feed) is
    created by the first load. Returns a row for each file: ``rows_read``,
    ``rows_loaded``, and ``rows_skipped`` for records that were there already.
    """
    if not files:
        return spark.createDataFrame([], LOAD_SCHEMA)
    delivered = read_deliveries(spark, spec, files)
    # Copies inside a file are gathered here, so that the layer is compared with each record once.
    records = materialize(_first_deliveries(delivered), "delivered-records")
    new, stored = records, _stored(spark, spec, layer)
    if stored is not None:
        months = [tuple(row) for row in records.select("year", "month").distinct().collect()]  # no more than were delivered
        held = _in_months_of(stored, months).withColumn("delivery", F.lit(-1))
        if not held.isEmpty():  # else all records are new, and need not be dealt out and written once more
            new = materialize(_first_deliveries(records.unionByName(held)).where("delivery >= 0"), "new-records")
    new.select(*TRIP_COLUMN_NAMES).hint("rebalance", *CONFORMED_PARTITIONS).write.mode("append").partitionBy(*CONFORMED_PARTITIONS).parquet(layer)
    numbered = spark.createDataFrame([(spec.name, file, number) for number, file in enumerate(files)], "feed string, file string, delivery int")
    read = delivered.groupBy("delivery").agg(F.count("*").alias("rows_read"))
    loaded = new.groupBy("delivery").agg(F.count("*").alias("rows_loaded"))
    counted = numbered.join(read, "delivery", "left").join(loaded, "delivery", "left").fillna(0, ["rows_read", "rows_loaded"])
    return counted.select("feed", "file", "rows_read", "rows_loaded", (F.col("rows_read") - F.col("rows_loaded")).alias("rows_skipped"))
