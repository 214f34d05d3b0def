"""Clean conformed trips into the trip fact and extract possible fraud.

The fact and the outlier report are two lazy branches over the same
conformed trips; they overlap (a high fare on a short trip is in both) and
do not cover everything (a NULL distance with an ordinary fare is in
neither). The mean used to impute zero distances is a scalar subquery, so
the plan stays lazy and no rows pass through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.schemas import TRIP_COLUMN_NAMES

# Thresholds of the cleaning rules.
FIRST_VALID_YEAR_AFTER = 2009
OUTLIER_FARE_OVER = 150.0
DISTANCE_LIMIT = 60.0


def filter_valid_years(trips: DataFrame, after: int = FIRST_VALID_YEAR_AFTER) -> DataFrame:
    """Keep trips whose pickup year is above ``after``; no upper bound.

    On the conformed layer ``year`` is a partition column, so this prunes
    folders instead of reading them.
    """
    return trips.where(F.col("year") > after)


def outlier_condition(fare_over: float = OUTLIER_FARE_OVER, distance_from: float = DISTANCE_LIMIT) -> Column:
    """True for ``fare_amount > fare_over`` or ``trip_distance >= distance_from``; never NULL."""
    return F.coalesce(F.col("fare_amount") > fare_over, F.lit(False)) | F.coalesce(
        F.col("trip_distance") >= distance_from, F.lit(False)
    )


def outlier_report(
    trips: DataFrame, fare_over: float = OUTLIER_FARE_OVER, distance_from: float = DISTANCE_LIMIT
) -> DataFrame:
    """Trips with ``fare_amount > fare_over`` or ``trip_distance >= distance_from``.

    A NULL on one side makes that side false. Nothing is imputed.
    """
    # A plain OR, where NULL fails the filter, is what Spark pushes into the Parquet scan.
    return trips.where((F.col("fare_amount") > fare_over) | (F.col("trip_distance") >= distance_from))


def filter_distance(trips: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Keep ``trip_distance < limit``; a NULL distance is dropped, negatives stay."""
    return trips.where(F.col("trip_distance") < limit)


def impute_distance(trips: DataFrame) -> DataFrame:
    """Replace a distance of exactly 0 with the mean of the non-zero distances.

    The mean is taken over ``trips`` itself (NULL when no distance is
    non-zero). ``average_speed`` is deliberately not recomputed.
    """
    d = F.col("trip_distance")
    # A conditional mean rather than a filter: the subquery then reads exactly
    # the rows the main plan reads, so adaptive execution can reuse one
    # shuffle of the trips for both instead of running it twice.
    mean = trips.agg(F.avg(F.when(d != 0, d))).scalar()
    return trips.withColumn("trip_distance", F.when(d == 0, mean).otherwise(d))


def impute_passengers(trips: DataFrame) -> DataFrame:
    """Turn a passenger count of 0 or NULL into 1."""
    p = F.col("passenger_count")
    return trips.withColumn(
        "passenger_count", F.when((p == 0) | p.isNull(), F.lit(1.0)).otherwise(p)
    )


def clean_trips(conformed: DataFrame) -> DataFrame:
    """The trip fact: valid years, distances below the limit, imputed values."""
    kept = filter_distance(filter_valid_years(conformed))
    return impute_passengers(impute_distance(kept)).select(*TRIP_COLUMN_NAMES)


def possible_fraud(conformed: DataFrame) -> DataFrame:
    """The outlier report over conformed trips of valid years."""
    return outlier_report(filter_valid_years(conformed)).select(*TRIP_COLUMN_NAMES)


def tag_fact_and_outliers(conformed: DataFrame) -> DataFrame:
    """Fact and outlier rows of valid-year trips in one pass, told apart by ``kind``.

    Each conformed trip yields a ``kind = 'fact'`` row (cleaned and imputed,
    as ``clean_trips``) when it is kept, and a ``kind = 'outlier'`` row (as
    is, as ``possible_fraud``) when it is possible fraud; a trip can yield
    both or neither. Writing this once, partitioned by ``kind``, produces
    both layers from a single read of the conformed trips; the imputation
    mean is a conditional aggregate over the same trips.
    """
    valid = filter_valid_years(conformed)
    d = F.col("trip_distance")
    kept = F.coalesce(d < DISTANCE_LIMIT, F.lit(False))
    mean = valid.agg(F.avg(F.when(kept & (d != 0), d))).scalar()
    p = F.col("passenger_count")
    cleaned = {
        "trip_distance": F.when(d == 0, mean).otherwise(d),
        "passenger_count": F.when((p == 0) | p.isNull(), F.lit(1.0)).otherwise(p),
    }
    fact_fields = [cleaned.get(c, F.col(c)).alias(c) for c in TRIP_COLUMN_NAMES]
    outlier_fields = [F.col(c).alias(c) for c in TRIP_COLUMN_NAMES]
    both = F.array(
        F.struct(F.lit("fact").alias("kind"), kept.alias("keep"), *fact_fields),
        F.struct(F.lit("outlier").alias("kind"), outlier_condition().alias("keep"), *outlier_fields),
    )
    return valid.select(F.inline(both)).where(F.col("keep")).drop("keep")


def split_trips(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fact, outliers)``: the two lazy branches over the same conformed trips."""
    return clean_trips(conformed), possible_fraud(conformed)


# --- DuckDB statements of the same results ----------------------------------

# Clean trips over the relation ``conformed_trips``.
CLEAN_TRIPS_SQL = """
WITH kept AS (SELECT * FROM conformed_trips WHERE year > 2009 AND trip_distance < 60)
SELECT vendorid, pickup_datetime, dropoff_datetime,
       CASE WHEN passenger_count = 0 OR passenger_count IS NULL THEN 1.0 ELSE passenger_count END
           AS passenger_count,
       CASE WHEN trip_distance = 0 THEN (SELECT avg(trip_distance) FROM kept WHERE trip_distance <> 0)
            ELSE trip_distance END AS trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee, taxi_type, trip_duration, average_speed, month, time, hour, timeofday, day_of_month,
       year, day_of_week, is_weekend, ehail_fee, trip_type
FROM kept
"""

# Possible-fraud trips over the relation ``conformed_trips``.
OUTLIER_TRIPS_SQL = """
SELECT * FROM conformed_trips
WHERE year > 2009 AND (coalesce(fare_amount > 150, false) OR coalesce(trip_distance >= 60, false))
"""
