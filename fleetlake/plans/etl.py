"""The trip job: raw feeds to conformed layer to fact and outlier tables.

Layers, per environment, under one root folder::

    <root>/<env>/conformed             partitioned by year, month, taxi_type
    <root>/<env>/transformed/fact      unpartitioned
    <root>/<env>/transformed/outliers  unpartitioned

The conformed layer is written and read back before cleaning. That cuts the
lineage at the deduplication (the one full-size shuffle), lets cleaning
prune stray years by folder, and means a lost executor costs at most one
stage.

In the full job each run writes its fact and outlier layers into a fresh
``transformed/<run>`` folder, and only after both are written are the
environment's two tables pointed at them. Replacing a table is then a
metadata change instead of a second copy of the data, and a failed run
leaves the previous tables intact. Earlier runs' folders are left in place
for a retention job to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.clean import filter_valid_years, tag_fact_and_outliers
from fleetlake.operators.conform import conform_trip_feeds, conformed_columns, dedup_trips, union_feeds
from fleetlake.schemas import CONFORMED_PARTITIONS, TRIP_COLUMN_NAMES, TRIP_SCHEMA
from fleetlake.sources.catalog import (
    FACT_TABLE,
    OUTLIER_TABLE,
    check_environment,
    create_trip_tables,
    env_table,
    point_table_at,
)
from fleetlake.sources.feeds import GREEN, YELLOW, FeedSpec, assert_feeds_usable, resolve_columns
from fleetlake.sources.sinks import replace_partitions, write_dealt, write_flat, write_split
from fleetlake.sources.tables import scan_partitioned

# The task that a raw record is dealt to, and the most records that a task should get.
PLACE = "__place"
ROWS_PER_TASK = 500_000
# Parts of a month whose records are counted, to find those repeated very often.
CELLS = 256


@dataclass(frozen=True)
class TripLayers:
    """Folders of one environment's trip layers; ``run`` versions the transformed ones."""

    root: str
    run: str | None = None

    @property
    def conformed(self) -> str:
        return f"{self.root}/conformed"

    @property
    def transformed(self) -> str:
        return f"{self.root}/transformed" + (f"/{self.run}" if self.run else "")

    @property
    def fact(self) -> str:
        return f"{self.transformed}/kind=fact"

    @property
    def outliers(self) -> str:
        return f"{self.transformed}/kind=outlier"


def deal_by_month(raw: DataFrame, spec: FeedSpec, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``raw`` dealt to tasks by month of pickup, all copies of a record to one task; adds the column ``PLACE``.

    A large month gets several tasks, small months share one. Deduplication
    needs no shuffle after this, and neither does writing by month. The months
    are counted first, which runs a job over three columns. Records repeated so
    often that they would crowd a task lose their repeats before they are dealt.
    """
    names = resolve_columns(raw, spec)
    pickup, dropoff, zone = (F.col(f"`{names[n]}`") for n in (f"{spec.time_prefix}pickup_datetime", f"{spec.time_prefix}dropoff_datetime", "PULocationID"))
    day = pickup.cast("timestamp_ntz")
    month = F.coalesce(F.year(day) * 12 + F.month(day), F.lit(0))
    record = F.xxhash64(pickup, dropoff, zone)
    cell = F.pmod(record, F.lit(CELLS))
    cells = raw.groupBy(month.alias("month"), cell.alias("cell")).agg(F.count("*").alias("n"))
    crowded = F.collect_list(F.when(F.col("n") > rows_per_task, F.col("cell")))
    months = cells.groupBy("month").agg(F.sum("n").alias("n"), crowded.alias("crowded")).orderBy("month").collect()

    first, tasks, places, room = {}, {}, 0, 0
    for row in months:
        if row.n > room:
            first[row.month], tasks[row.month] = places, -(-row.n // rows_per_task)
            places += tasks[row.month]
            room = rows_per_task // 32
        else:
            first[row.month], tasks[row.month] = places - 1, 1
        room = max(0, room - row.n)

    if not months:
        return raw.withColumn(PLACE, F.lit(0))

    def of_month(numbers: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[month]

    repeated = [row.month * CELLS + part for row in months for part in row.crowded]
    if repeated:
        here = (month * CELLS + cell).isin(repeated)
        raw = raw.where(~here).union(dedup_trips(raw.where(here)))
    place = of_month(first) + F.pmod(record, of_month(tasks))
    return raw.withColumn(PLACE, place.cast("int")).repartitionById(places, F.col(PLACE))


def build_conformed_layer(yellow_raw: DataFrame, green_raw: DataFrame, path: str) -> None:
    """Conform both feeds and replace the conformed layer at ``path`` whole.

    Stops before writing anything if a feed lacks a required column.
    """
    assert_feeds_usable({"yellow": yellow_raw, "green": green_raw})
    feeds = []
    for raw, spec in ((yellow_raw, YELLOW), (green_raw, GREEN)):
        pickup = resolve_columns(raw, spec)[f"{spec.time_prefix}pickup_datetime"]
        feeds.append(dedup_trips(deal_by_month(raw, spec), order=pickup).select(*conformed_columns(raw, spec)))
    write_dealt(union_feeds(*feeds), path, CONFORMED_PARTITIONS)


def read_conformed(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
    months: Iterable[int] | None = None,
) -> DataFrame:
    """Read the conformed layer, restoring year, month and taxi_type from folders.

    ``years`` and ``months`` (None for all) become partition filters, so only
    the chosen folders are listed and read.
    """
    df = scan_partitioned(spark, path, TRIP_SCHEMA)
    for column, chosen in (("year", years), ("month", months)):
        if chosen is not None:
            values = sorted({int(v) for v in chosen})
            df = df.where(F.col(column).isin(values) if values else F.lit(False))
    return df.select(*TRIP_COLUMN_NAMES)


def scan_conformed_valid_years(spark: SparkSession, path: str) -> DataFrame:
    """The conformed layer without years up to 2009, pruned by folder."""
    df = scan_partitioned(spark, path, TRIP_SCHEMA)
    return filter_valid_years(df).select(*TRIP_COLUMN_NAMES)


def build_transformed_layers(spark: SparkSession, layers: TripLayers) -> None:
    """Clean the conformed layer into the fact and outlier layers (both replaced).

    Both layers come from one read of the conformed layer: the tagged rows
    are written once, partitioned by ``kind``, so each layer is one folder
    (``kind=fact``, ``kind=outlier``) whose files hold the 32 trip columns.
    A layer without rows is written as an empty dataset so that it can
    still be read.
    """
    tagged = tag_fact_and_outliers(scan_conformed_valid_years(spark, layers.conformed))
    write_split(tagged, layers.transformed, "kind", 2)
    tagged_schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("kind", T.StringType())])
    # The written files are listed, not read: a kind without files has no rows.
    files = spark.read.schema(tagged_schema).parquet(layers.transformed).inputFiles()
    for kind, path in (("fact", layers.fact), ("outlier", layers.outliers)):
        if not any(f"/kind={kind}/" in f for f in files):
            write_flat(spark.createDataFrame([], TRIP_SCHEMA), path)


def run_trip_etl(
    spark: SparkSession,
    yellow_raw: DataFrame,
    green_raw: DataFrame,
    root: str,
    namespace: str,
    env: str,
) -> DataFrame:
    """Run the whole trip job for ``env`` and return its fact table.

    ``env`` must be 'dev' or 'prod' and is checked before anything is read
    or written. Layers go under ``<root>/<env>``; the transformed layers of
    this run get their own folder, and the environment's fact and outlier
    tables are pointed at them once both are written. The other
    environment's tables and folders are not touched, and a rerun on the
    same input leaves tables with the same rows.
    """
    check_environment(env)
    layers = TripLayers(f"{root}/{env}", run=uuid.uuid4().hex[:12])
    create_trip_tables(spark, namespace, f"{root}/warehouse", env)
    build_conformed_layer(yellow_raw, green_raw, layers.conformed)
    build_transformed_layers(spark, layers)
    fact_table = env_table(namespace, env, FACT_TABLE)
    point_table_at(spark, fact_table, layers.fact)
    point_table_at(spark, env_table(namespace, env, OUTLIER_TABLE), layers.outliers)
    return spark.table(fact_table)


def _month_bounds(year: int, month: int) -> tuple[str, str]:
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00", f"{nxt[0]:04d}-{nxt[1]:02d}-01 00:00:00"


def _pickup_in_months(raw: DataFrame, spec: FeedSpec, months: list[tuple[int, int]]) -> Column:
    pickup = F.col(f"`{resolve_columns(raw, spec)[spec.time_prefix + 'pickup_datetime']}`").cast("timestamp_ntz")
    cond = F.lit(False)
    for y, m in months:
        lo, hi = _month_bounds(y, m)
        cond = cond | ((pickup >= F.lit(lo).cast("timestamp_ntz")) & (pickup < F.lit(hi).cast("timestamp_ntz")))
    return cond


def refresh_conformed_months(
    yellow_raw: DataFrame,
    green_raw: DataFrame,
    path: str,
    months: Iterable[tuple[int, int]],
) -> None:
    """Re-conform the given (year, month) pickups and overwrite only their partitions.

    The raw feeds are filtered to those months before deduplication (the
    range predicates reach the Parquet scan), and the write replaces just
    the (year, month, taxi_type) folders that the new rows fill.
    """
    wanted = sorted({(int(y), int(m)) for y, m in months})
    if not wanted:
        return
    assert_feeds_usable({"yellow": yellow_raw, "green": green_raw})
    y = yellow_raw.where(_pickup_in_months(yellow_raw, YELLOW, wanted))
    g = green_raw.where(_pickup_in_months(green_raw, GREEN, wanted))
    key = F.col("year") * 100 + F.col("month")
    fresh = conform_trip_feeds(y, g).where(key.isin([yy * 100 + mm for yy, mm in wanted]))
    replace_partitions(fresh, path, CONFORMED_PARTITIONS)
