"""Readers of the stored input tables.

``TripTables`` names the Parquet datasets of one data folder - the two raw
trip feeds, collision reports, the zone and code lookups and the subway
entrances - so that jobs take one folder and find every input in it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.schemas import CODE_LOOKUPS
from fleetlake.sources.feeds import GREEN, YELLOW, read_feed


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every file matching ``path`` with the schema stored in the files."""
    return spark.read.parquet(path)


def scan_partitioned(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned dataset, recovering partition columns from ``name=value`` folders.

    With ``schema`` (which must include the partition columns) the partition
    values take its types instead of inferred ones.
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a fixed schema, skipping one header line; fields may be double-quoted."""
    return spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"').csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV taking column names from the header and inferring types.

    Inference reads the data an extra time and may reinterpret text (a clock
    time such as ``7:05`` becomes a timestamp); loads that must keep text as
    given read with ``scan_csv_text`` and convert afterwards.
    """
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)


def scan_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with names from the header and every field as text."""
    return spark.read.option("header", True).option("escape", '"').csv(path)


@dataclass(frozen=True)
class TripTables:
    """The input tables of one data folder, each ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """The table's path written as a glob that matches only itself.

        A file stream source needs a folder or a glob; the glob form lets a
        table stored as one file be streamed as well as a folder of files.
        """
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    def table(self, name: str) -> DataFrame:
        return scan_parquet(self.spark, self.path(name))

    def yellow(self) -> DataFrame:
        return read_feed(self.spark, YELLOW, self.path("yellow_tripdata"))

    def green(self) -> DataFrame:
        return read_feed(self.spark, GREEN, self.path("green_tripdata"))

    def zones(self) -> DataFrame:
        return self.table("dim_zone_lookup")

    def crashes(self) -> DataFrame:
        return self.table("crash_data")

    def subway(self) -> DataFrame:
        return self.table("subway_data")

    def lookup(self, name: str) -> DataFrame:
        if name not in CODE_LOOKUPS:
            raise KeyError(f"unknown code lookup {name!r}")
        return self.table(name)

    def code_lookups(self) -> dict[str, DataFrame]:
        return {name: self.lookup(name) for name in CODE_LOOKUPS}
