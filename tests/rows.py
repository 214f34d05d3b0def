"""Builders of small raw trip rows for hand-written cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

YELLOW_RAW = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

GREEN_RAW = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("trip_type", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def yellow_row(
    pickup="2024-01-10 08:00:00",
    dropoff=None,
    vendor=1,
    passengers=1.0,
    distance=2.0,
    fare=10.0,
    pu=100,
    do=200,
    payment=1,
    ratecode=1.0,
    flag="N",
):
    p = ts(pickup)
    d = ts(dropoff) if dropoff else p + dt.timedelta(minutes=10)
    return (vendor, p, d, passengers, distance, ratecode, flag, pu, do, payment, fare, 0.5, 0.5, 1.0, 0.0,
            1.0, None if fare is None else fare + 3.0, 2.5, 0.0)


def green_row(pickup="2024-01-10 08:00:00", dropoff=None, vendor=2, passengers=1.0, distance=2.0, fare=10.0,
              pu=74, do=75, payment=1.0, trip_type=1.0):
    p = ts(pickup)
    d = ts(dropoff) if dropoff else p + dt.timedelta(minutes=10)
    return (vendor, p, d, "N", 1.0, pu, do, passengers, distance, fare, 0.5, 0.5, 1.0, 0.0, None, 1.0,
            None if fare is None else fare + 3.0, payment, trip_type, 2.5)


def yellow_df(spark, rows):
    return spark.createDataFrame(rows, YELLOW_RAW)


def green_df(spark, rows):
    return spark.createDataFrame(rows, GREEN_RAW)


def zones_df(spark):
    """A small zone lookup: three airports, a repeated zone name, non-city boroughs."""
    rows = [
        (1, "EWR", "Newark Airport", "EWR"),
        (56, "Queens", "Corona", "Boro Zone"),
        (57, "Queens", "Corona", "Boro Zone"),
        (74, "Manhattan", "East Harlem North", "Boro Zone"),
        (75, "Manhattan", "East Harlem South", "Boro Zone"),
        (100, "Manhattan", "Garment District", "Yellow Zone"),
        (132, "Queens", "JFK Airport", "Airports"),
        (138, "Queens", "LaGuardia Airport", "Airports"),
        (200, "Bronx", "Riverdale", "Boro Zone"),
        (264, "Unknown", "NV", "N/A"),
        (265, "N/A", "Outside of NYC", "N/A"),
    ]
    return spark.createDataFrame(rows, "locationid int, borough string, zone string, service_zone string")
