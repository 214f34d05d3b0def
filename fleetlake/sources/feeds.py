"""Descriptions of the raw trip feeds and their readers.

A feed is described once - its name, the prefix of its two timestamp
columns and the columns only it carries - instead of writing one conform
function per feed. The description also drives the schema check that stops
the conform job when a required column is missing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D = T.DoubleType()

# Raw columns every feed must carry, with the type they take in the conformed
# layer. "pickup_datetime" and "dropoff_datetime" are written without the
# feed's prefix here.
COMMON_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("RatecodeID", _D),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", _D),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
]


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto the conformed trip layout.

    ``own_columns`` are raw columns only this feed carries; ``defaults`` fill
    conformed columns the feed lacks.
    """

    name: str
    time_prefix: str
    own_columns: tuple[tuple[str, T.DataType], ...] = ()
    defaults: dict[str, float] = field(default_factory=dict)

    def required_columns(self) -> list[tuple[str, T.DataType]]:
        """Raw names (prefix applied) and conformed types, in check order."""
        out = []
        for name, dtype in COMMON_COLUMNS:
            if name in ("pickup_datetime", "dropoff_datetime"):
                name = self.time_prefix + name
            out.append((name, dtype))
        out.extend(self.own_columns)
        return out

    def conformed_name(self, raw_name: str) -> str:
        """Lower-case conformed name of a required raw column."""
        lowered = raw_name.lower()
        if lowered.startswith(self.time_prefix):
            lowered = lowered[len(self.time_prefix):]
        return lowered


YELLOW = FeedSpec(
    name="yellow",
    time_prefix="tpep_",
    own_columns=(("Airport_fee", _D),),
    defaults={"ehail_fee": 0.0, "trip_type": -1.0},
)

GREEN = FeedSpec(
    name="green",
    time_prefix="lpep_",
    own_columns=(("ehail_fee", _D), ("trip_type", _D)),
    defaults={"airport_fee": 0.0},
)

FEEDS = {"yellow": YELLOW, "green": GREEN}


class MissingFeedColumns(ValueError):
    """A raw feed lacks columns the conform job needs."""


def resolve_columns(df: DataFrame, spec: FeedSpec) -> dict[str, str]:
    """Map each required raw name to the feed's actual column, ignoring case.

    Raises ``MissingFeedColumns`` naming every absent column.
    """
    actual = {f.name.lower(): f.name for f in df.schema.fields}
    found, missing = {}, []
    for name, _ in spec.required_columns():
        if name.lower() in actual:
            found[name] = actual[name.lower()]
        else:
            missing.append(name)
    if missing:
        raise MissingFeedColumns(f"{spec.name} feed lacks required columns: {', '.join(missing)}")
    return found


def files_by_schema(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Groups of Parquet files whose columns agree in type, each with its joint schema.

    Spark merges the footers of all files in one distributed job. Only where
    types disagree is the list halved and each half looked at again, so the
    number of jobs follows the number of type changes, not that of the files.
    """
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*files).schema, files)]
    except (PySparkException, Py4JJavaError) as error:
        if len(files) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    half = len(files) // 2
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for schema, part in files_by_schema(spark, files[:half]) + files_by_schema(spark, files[half:]):
        groups.setdefault(schema.json(), (schema, []))[1].extend(part)
    return list(groups.values())


def has_mixed_types(spark: SparkSession, *paths: str) -> bool:
    """Whether any column has different types in different files."""
    files = sorted(unquote(file) for file in spark.read.parquet(*paths).inputFiles())
    return len(files) > 1 and len(files_by_schema(spark, files)) > 1


def read_feed(spark: SparkSession, spec: FeedSpec, *paths: str) -> DataFrame:
    """Read one raw feed from Parquet files, folders or globs.

    Deliveries may disagree on a column's physical type (bigint in one month,
    double in another). Files that agree are read together; if there are
    several such groups, each has its required columns cast to their conformed
    types, and the groups are appended by name. A single file is read as is.
    """
    if not paths:
        raise ValueError("read_feed needs at least one path")
    feed = spark.read.parquet(*paths)
    files = sorted(unquote(file) for file in feed.inputFiles())
    if len(files) < 2:
        return feed
    groups = files_by_schema(spark, files)
    if len(groups) == 1:
        return spark.read.schema(groups[0][0]).parquet(*paths)
    parts = []
    for schema, members in groups:
        part = spark.read.schema(schema).parquet(*members)
        columns = resolve_columns(part, spec)
        parts.append(part.withColumns({columns[name]: F.col(columns[name]).cast(dtype) for name, dtype in spec.required_columns()}))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def check_feed_schemas(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """Report each required column's presence and type per feed.

    One row per (feed, required column) with ``raw_type`` (NULL when absent),
    ``target_type`` and ``status``: 'ok' when the types agree, 'cast' when the
    column is present with another type and 'missing' when it is absent.
    Only schemas are inspected; no data is read.
    """
    rows = []
    for feed_name, df in feeds.items():
        spec = FEEDS[feed_name]
        types = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        for name, dtype in spec.required_columns():
            raw_type = types.get(name.lower())
            target = dtype.simpleString()
            status = "missing" if raw_type is None else ("ok" if raw_type == target else "cast")
            rows.append((feed_name, name, raw_type, target, status))
    schema = "feed string, column_name string, raw_type string, target_type string, status string"
    return spark.createDataFrame(rows, schema)


def assert_feeds_usable(feeds: dict[str, DataFrame]) -> None:
    """Stop with ``MissingFeedColumns`` when any feed lacks a required column."""
    for feed_name, df in feeds.items():
        resolve_columns(df, FEEDS[feed_name])


# --- DuckDB statement of the same result -------------------------------------


def _required_values_sql() -> str:
    rows = []
    for spec in (YELLOW, GREEN):
        for name, dtype in spec.required_columns():
            rows.append(f"('{spec.name}', '{name}', '{dtype.simpleString()}')")
    return ",\n       ".join(rows)


# Presence and type of each required column, read from DuckDB's catalog of the
# raw tables ``yellow_tripdata`` and ``green_tripdata``; DuckDB type names are
# spelt as Spark's.
CHECK_FEED_SCHEMAS_SQL = f"""
WITH required(feed, column_name, target_type) AS (
VALUES {_required_values_sql()}
), raw AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'FLOAT' THEN 'float'
                        WHEN 'SMALLINT' THEN 'smallint' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                        ELSE lower(data_type) END AS raw_type
  FROM information_schema.columns
  WHERE table_name IN ('yellow_tripdata', 'green_tripdata')
)
SELECT r.feed, r.column_name, w.raw_type, r.target_type,
       CASE WHEN w.raw_type IS NULL THEN 'missing' WHEN w.raw_type = r.target_type THEN 'ok' ELSE 'cast' END
           AS status
FROM required r
LEFT JOIN raw w ON w.table_name = r.feed || '_tripdata' AND lower(w.column_name) = lower(r.column_name)
"""
