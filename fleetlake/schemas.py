"""Spark schemas of the stored tables.

The trip fact and the outlier report share one 32-column layout; the other
tables are the collision table, the subway entrance table, the published
price table and the six lookups.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 columns of the conformed trip layer, the trip fact and the outlier
# report, in their stored order.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.IntegerType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("taxi_type", T.StringType()),
    ("trip_duration", T.DoubleType()),
    ("average_speed", T.DoubleType()),
    ("month", T.IntegerType()),
    ("time", T.StringType()),
    ("hour", T.StringType()),
    ("timeofday", T.StringType()),
    ("day_of_month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("is_weekend", T.BooleanType()),
    ("ehail_fee", T.DoubleType()),
    ("trip_type", T.DoubleType()),
]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])
TRIP_COLUMN_NAMES = [n for n, _ in TRIP_COLUMNS]

# Folder layout of the conformed layer.
CONFORMED_PARTITIONS = ["year", "month", "taxi_type"]

CRASH_SCHEMA = T.StructType(
    [
        T.StructField("crash_date", T.DateType()),
        T.StructField("crash_time", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zip_code", T.DecimalType(38, 0)),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("collision_id", T.DecimalType(38, 0)),
    ]
)

_COORD = T.DecimalType(38, 10)
SUBWAY_SCHEMA = T.StructType(
    [
        T.StructField("division", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("station_latitude", _COORD),
        T.StructField("station_longitude", _COORD),
        T.StructField("daytime_routes", T.StringType()),
        T.StructField("entrance_type", T.StringType()),
        T.StructField("entry", T.StringType()),
        T.StructField("exit_only", T.StringType()),
        T.StructField("vending", T.StringType()),
        T.StructField("staffing", T.StringType()),
        T.StructField("staff_hours", T.StringType()),
        T.StructField("north_south_street", T.StringType()),
        T.StructField("east_west_street", T.StringType()),
        T.StructField("corner", T.StringType()),
        T.StructField("entrance_latitude", _COORD),
        T.StructField("entrance_longitude", _COORD),
        T.StructField("entrance_georeference", T.StringType()),
        T.StructField("station_georeference", T.StringType()),
    ]
)

# The published price table; the count is stored as a 32-bit integer.
PRICE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("borough", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("avg_collision_count", T.IntegerType()),
        T.StructField("percent_increase", T.DoubleType()),
    ]
)

# Display header of the exported price CSV, in column order.
PRICE_CSV_HEADER = ["BOROUGH", "HOUR", "Avg Collision Count", "Percent Increase"]

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("locationid", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# The five code lookups: table name -> (key column, label column, key type).
CODE_LOOKUPS: dict[str, tuple[str, str, T.DataType]] = {
    "dim_payment_type": ("id", "payment_type", T.IntegerType()),
    "dim_ratecode": ("id", "ratecode", T.IntegerType()),
    "dim_vendor_id": ("id", "vendor", T.IntegerType()),
    "dim_trip_type": ("id", "trip_type", T.IntegerType()),
    "dim_store_fwd_flag": ("y_n", "s", T.StringType()),
}


def lookup_schema(name: str) -> T.StructType:
    key, label, key_type = CODE_LOOKUPS[name]
    return T.StructType([T.StructField(key, key_type), T.StructField(label, T.StringType())])
