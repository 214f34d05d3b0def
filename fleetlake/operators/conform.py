"""Conform the raw trip feeds into one trip layout.

Each feed is deduplicated on its own raw columns first - the only full-size
shuffle of the job - and then projected in a single ``select`` that renames,
casts and derives every conformed column. The two feeds are appended with
their repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fleetlake import functions as tf
from fleetlake.schemas import TRIP_COLUMN_NAMES, TRIP_SCHEMA
from fleetlake.sources.feeds import GREEN, YELLOW, FeedSpec, resolve_columns


def dedup_trips(raw: DataFrame, order: str | None = None) -> DataFrame:
    """Drop rows equal in every raw column (NULLs equal), keeping one.

    Spark plans this as a hash aggregate with a map-side partial step, so a
    row repeated many times is collapsed before the shuffle.

    Where each task has all copies of its rows already, both steps would run in
    that task, each with a table of all its rows. Give the column ``order``
    there: rows are then sorted by it and by the others, and of equal rows,
    which follow each other, the first is kept. A task holds its rows once and
    passes them on in that order.
    """
    if order is None:
        return raw.dropDuplicates()
    # Like grouping, this makes -0.0 and 0.0 one value, written 0.0.
    fractions = {f.name: F.col(f"`{f.name}`") + F.lit(0).cast(f.dataType) for f in raw.schema.fields if isinstance(f.dataType, DoubleType | FloatType)}
    first, *others = [F.col(f"`{name}`") for name in sorted(raw.columns, key=lambda name: name != order)]
    copy = F.row_number().over(Window.partitionBy(first, *others).orderBy(first))
    return raw.withColumns(fractions).withColumn("__copy", copy).where("__copy = 1").drop("__copy")


def rename_timestamps(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Drop the feed's prefix (``tpep_``/``lpep_``) from the two timestamp columns.

    Both become wall-clock ``timestamp_ntz`` values.
    """
    actual = resolve_columns(raw, spec)
    renamed = {}
    for name in ("pickup_datetime", "dropoff_datetime"):
        source = actual[spec.time_prefix + name]
        renamed[name] = F.col(f"`{source}`").cast("timestamp_ntz")
    return raw.withColumns(renamed).drop(*[actual[spec.time_prefix + n] for n in renamed])


def tag_feed(df: DataFrame, name: str) -> DataFrame:
    """Add ``taxi_type``, the feed's name."""
    return df.withColumn("taxi_type", F.lit(name))


def derive_trip_columns(df: DataFrame, legacy_weekend: bool = False) -> DataFrame:
    """Add duration, speed and the calendar and clock fields of the pickup time."""
    pickup = F.col("pickup_datetime")
    duration = tf.trip_duration(pickup, F.col("dropoff_datetime"))
    return df.withColumns(
        {
            "trip_duration": duration,
            "average_speed": tf.average_speed(F.col("trip_distance").cast("double"), duration),
            **tf.calendar_parts(pickup),
            **tf.clock_strings(pickup),
            "timeofday": tf.time_of_day(pickup),
            "day_of_week": tf.day_of_week(pickup),
            "is_weekend": tf.is_weekend(pickup, legacy=legacy_weekend),
        }
    )


def fill_feed_columns(df: DataFrame, defaults: dict[str, float]) -> DataFrame:
    """Give the feed the conformed columns it lacks, as constants."""
    return df.withColumns({name: F.lit(value).cast("double") for name, value in defaults.items()})


def align_columns(df: DataFrame) -> DataFrame:
    """Select the 32 conformed columns in stored order, named in lower case and typed.

    Extra columns are dropped; a missing column is an error.
    """
    actual = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [n for n in TRIP_COLUMN_NAMES if n not in actual]
    if missing:
        raise ValueError(f"cannot align trips, missing columns: {', '.join(missing)}")
    types = {f.name: f.dataType for f in TRIP_SCHEMA.fields}
    return df.select(*[F.col(f"`{actual[n]}`").cast(types[n]).alias(n) for n in TRIP_COLUMN_NAMES])


def conform_feed_stepwise(raw: DataFrame, spec: FeedSpec, legacy_weekend: bool = False) -> DataFrame:
    """``conform_feed`` written as its separate steps, for readers and custom feeds.

    Catalyst collapses the steps into the same single projection; building
    the plan step by step only costs more analysis on the driver.
    """
    resolve_columns(raw, spec)
    return (
        dedup_trips(raw)
        .transform(rename_timestamps, spec)
        .transform(tag_feed, spec.name)
        .transform(derive_trip_columns, legacy_weekend)
        .transform(fill_feed_columns, spec.defaults)
        .transform(align_columns)
    )


def conform_feed(raw: DataFrame, spec: FeedSpec, legacy_weekend: bool = False) -> DataFrame:
    """Deduplicate one raw feed and project it onto the conformed layout.

    Renaming, tagging, deriving, filling and aligning (see
    ``conform_feed_stepwise``) are one ``select`` over the deduplicated rows.
    Fails with ``MissingFeedColumns`` if the feed lacks a required column.
    """
    return dedup_trips(raw).select(*conformed_columns(raw, spec, legacy_weekend))


def conformed_columns(raw: DataFrame, spec: FeedSpec, legacy_weekend: bool = False) -> list[Column]:
    """The 32 conformed column expressions of one feed over its raw columns.

    The same projection serves the batch job and the streaming job, which
    applies it after its own stateful deduplication.
    """
    actual = resolve_columns(raw, spec)
    types = {f.name: f.dataType for f in TRIP_SCHEMA.fields}
    base: dict[str, Column] = {}
    for raw_name, _ in spec.required_columns():
        name = spec.conformed_name(raw_name)
        base[name] = F.col(f"`{actual[raw_name]}`").cast(types[name])
    for name, value in spec.defaults.items():
        base[name] = F.lit(value).cast(types[name])
    pickup = base["pickup_datetime"]
    duration = tf.trip_duration(pickup, base["dropoff_datetime"])
    derived = {
        "taxi_type": F.lit(spec.name),
        "trip_duration": duration,
        "average_speed": tf.average_speed(base["trip_distance"], duration),
        "month": F.month(pickup),
        "time": tf.clock_time(pickup),
        "hour": tf.clock_hour(pickup),
        "timeofday": tf.time_of_day(pickup),
        "day_of_month": F.dayofmonth(pickup),
        "year": F.year(pickup),
        "day_of_week": tf.day_of_week(pickup),
        "is_weekend": tf.is_weekend(pickup, legacy=legacy_weekend),
    }
    exprs = {**base, **derived}
    return [exprs[name].cast(types[name]).alias(name) for name in TRIP_COLUMN_NAMES]


def conform_yellow(raw: DataFrame, legacy_weekend: bool = False) -> DataFrame:
    """Conformed trips of the yellow feed."""
    return conform_feed(raw, YELLOW, legacy_weekend)


def conform_green(raw: DataFrame, legacy_weekend: bool = False) -> DataFrame:
    """Conformed trips of the green feed (its own column order and types)."""
    return conform_feed(raw, GREEN, legacy_weekend)


def union_feeds(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Append conformed green trips to conformed yellow trips, repeats kept."""
    return yellow.select(*TRIP_COLUMN_NAMES).unionByName(green.select(*TRIP_COLUMN_NAMES))


def conform_trip_feeds(yellow_raw: DataFrame, green_raw: DataFrame, legacy_weekend: bool = False) -> DataFrame:
    """Both raw feeds as one conformed trip table (32 columns)."""
    return union_feeds(conform_yellow(yellow_raw, legacy_weekend), conform_green(green_raw, legacy_weekend))


# --- DuckDB statement of the same result -------------------------------------


def _feed_select_sql(table: str, prefix: str, feed: str, airport_fee: str, ehail_fee: str, trip_type: str) -> str:
    p = f"CAST({prefix}pickup_datetime AS TIMESTAMP)"
    d = f"CAST({prefix}dropoff_datetime AS TIMESTAMP)"
    return f"""
SELECT CAST(VendorID AS INTEGER) AS vendorid, {p} AS pickup_datetime, {d} AS dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(RatecodeID AS DOUBLE) AS ratecodeid, CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pulocationid, CAST(DOLocationID AS INTEGER) AS dolocationid,
       CAST(payment_type AS DOUBLE) AS payment_type, CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(extra AS DOUBLE) AS extra, CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount,
       CAST(tolls_amount AS DOUBLE) AS tolls_amount, CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
       CAST(total_amount AS DOUBLE) AS total_amount, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
       CAST({airport_fee} AS DOUBLE) AS airport_fee, '{feed}' AS taxi_type,
       CAST(floor(epoch_us({d}) / 1000000) - floor(epoch_us({p}) / 1000000) AS DOUBLE) / 60 AS trip_duration,
       CAST({ehail_fee} AS DOUBLE) AS ehail_fee, CAST({trip_type} AS DOUBLE) AS trip_type
FROM (SELECT DISTINCT * FROM {table})
"""


# Conformed trips over the raw tables ``yellow_tripdata`` and ``green_tripdata``.
CONFORMED_TRIPS_SQL = f"""
SELECT vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       taxi_type, trip_duration,
       CASE WHEN trip_duration <> 0 THEN trip_distance / (trip_duration / 60) END AS average_speed,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       strftime(pickup_datetime, '%H:%M:%S') AS time,
       lpad(CAST(hour(pickup_datetime) AS VARCHAR), 2, '0') AS hour,
       CASE WHEN hour(pickup_datetime) < 12 THEN 'Morning'
            WHEN hour(pickup_datetime) < 18 THEN 'Afternoon' ELSE 'Evening' END AS timeofday,
       CAST(day(pickup_datetime) AS INTEGER) AS day_of_month,
       CAST(year(pickup_datetime) AS INTEGER) AS year,
       strftime(pickup_datetime, '%a') AS day_of_week,
       coalesce(dayofweek(pickup_datetime) IN (0, 6), false) AS is_weekend,
       ehail_fee, trip_type
FROM (
{_feed_select_sql("yellow_tripdata", "tpep_", "yellow", "Airport_fee", "0", "-1")}
UNION ALL
{_feed_select_sql("green_tripdata", "lpep_", "green", "0", "ehail_fee", "trip_type")}
)
"""
