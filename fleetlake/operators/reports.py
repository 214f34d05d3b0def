"""Trip analysis aggregates and reporting views over the trip fact.

Every report is a grouped aggregate that Spark runs as a map-side partial
aggregation followed by a final merge, so a hot pickup zone is collapsed in
each task before the shuffle. Zone labels come from a size-checked broadcast
join, so the fact is never shuffled for them. Filters on the lookup (city
boroughs, airport names) are applied before the join and filters on the fact
(airport drop-offs) reach the Parquet scan.

Each report has a DuckDB statement of the same result (``*_SQL``) over the
relations ``clean_trips``, ``outlier_trips`` and ``dim_zone_lookup``; the test
suite checks the Spark result against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.labels import AIRPORT_LABELS, AIRPORT_ZONE_NAMES, airport_label
from fleetlake.operators.clean import filter_valid_years, outlier_condition
from fleetlake.operators.joins import join_pickup_zone

# The five boroughs of the city proper, as spelt in the zone lookup.
CITY_BOROUGHS = ["Bronx", "Brooklyn", "Queens", "Staten Island", "Manhattan"]


def _mean_by(fact: DataFrame, key: str, measure: str) -> DataFrame:
    return fact.groupBy(key).agg(F.avg(measure).alias(f"avg_{measure}"))


# --- trip analysis -----------------------------------------------------------


def duration_by_weekday(fact: DataFrame) -> DataFrame:
    """Mean trip duration (minutes) per day of week."""
    return _mean_by(fact, "day_of_week", "trip_duration")


def duration_by_timeofday(fact: DataFrame) -> DataFrame:
    """Mean trip duration (minutes) per time of day."""
    return _mean_by(fact, "timeofday", "trip_duration")


def duration_by_taxi_type(fact: DataFrame) -> DataFrame:
    """Mean trip duration (minutes) per feed."""
    return _mean_by(fact, "taxi_type", "trip_duration")


def distance_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean trip distance per pickup borough, non-city boroughs included."""
    return _mean_by(join_pickup_zone(fact.select("pulocationid", "trip_distance"), zones), "borough", "trip_distance")


def distance_by_timeofday(fact: DataFrame) -> DataFrame:
    """Mean trip distance per time of day."""
    return _mean_by(fact, "timeofday", "trip_distance")


def distance_by_taxi_type(fact: DataFrame) -> DataFrame:
    """Mean trip distance per feed."""
    return _mean_by(fact, "taxi_type", "trip_distance")


def fare_by_timeofday(fact: DataFrame) -> DataFrame:
    """Mean fare per time of day."""
    return _mean_by(fact, "timeofday", "fare_amount")


def fare_by_taxi_type(fact: DataFrame) -> DataFrame:
    """Mean fare per feed."""
    return _mean_by(fact, "taxi_type", "fare_amount")


def fare_by_payment_type(fact: DataFrame) -> DataFrame:
    """Mean fare per raw payment code; a missing code is its own group."""
    return _mean_by(fact, "payment_type", "fare_amount")


def congestion_by_hour(fact: DataFrame) -> DataFrame:
    """Ride count and mean duration per pickup hour, in hour order."""
    return (
        fact.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("total_rides"), F.avg("trip_duration").alias("avg_trip_duration"))
        .orderBy(F.asc_nulls_last("hour"))
    )


def congestion_by_weekday_zone(fact: DataFrame) -> DataFrame:
    """Ride count and mean duration per day of week and pickup zone id."""
    return (
        fact.groupBy("day_of_week", "pulocationid")
        .agg(F.count(F.lit(1)).alias("total_rides"), F.avg("trip_duration").alias("avg_trip_duration"))
        .orderBy(F.asc_nulls_last("pulocationid"), F.asc_nulls_last("day_of_week"))
    )


def passenger_demand(fact: DataFrame) -> DataFrame:
    """Ride count per day of week, time of day and pickup zone id."""
    return fact.groupBy("day_of_week", "timeofday", "pulocationid").agg(F.count(F.lit(1)).alias("total_rides"))


# --- reporting views ---------------------------------------------------------


# Decimal type in which measure values are summed exactly for rounded means:
# ten integer and ten fractional digits per value; a sum gets ten more digits.
EXACT_MEAN_TYPE = "decimal(20,10)"


def rounded_mean(column: str, digits: int) -> Column:
    """Mean of ``column`` (NULLs ignored) rounded to ``digits`` decimals, half away from zero.

    The values are summed as decimals (exact), and the rounding is done on
    whole numbers: with X = |sum| * 10^digits and n values,
    round(X / n) = floor((2X + n) / (2n)), where the floor is the exact
    quotient (A - (A mod B)) / B. Halves therefore round away from zero as
    for the true mean, not as for its nearest binary double. The decimal
    types are kept narrow enough that no step loses scale. Where a value is
    too large for them, the mean of doubles is rounded instead. NULL when no
    value is present.
    """
    exact = F.col(column).try_cast(EXACT_MEAN_TYPE)
    total = F.sum(exact)
    n = F.count(F.col(column))
    scaled = F.abs(total) * F.lit(10**digits).cast("decimal(3,0)")
    a = scaled + scaled + n.cast("decimal(20,0)")
    b = (n * 2).cast("decimal(20,0)")
    q = (a - F.pmod(a, b)) / b
    rounded = (F.signum(total) * q.cast("double")) / F.lit(float(10**digits))
    return F.when(F.count(exact) < n, F.round(F.avg(column), digits)).when(n > 0, rounded)


def _ride_measure(legacy: bool):
    """Rides are counted; ``legacy`` sums vendor ids as the published dashboard did."""
    return F.sum("vendorid").cast("bigint") if legacy else F.count(F.lit(1))


def filter_city_boroughs(df: DataFrame, column: str = "borough") -> DataFrame:
    """Keep rows of the five city boroughs (exact text); EWR, Unknown and N/A go."""
    return df.where(F.col(column).isin(CITY_BOROUGHS))


def _city_trips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    # Filtering the lookup first keeps the broadcast side small and drops
    # non-city trips in the join itself.
    return join_pickup_zone(fact, filter_city_boroughs(zones))


def borough_trip_stats(fact: DataFrame, zones: DataFrame, legacy: bool = False) -> DataFrame:
    """Rounded means of passengers, distance, fare, tip and total per city borough.

    ``avg_ride_count`` is the number of trips (the sum of vendor ids with
    ``legacy=True``). Rows are in ascending ride count, ties by borough.
    """
    trips = _city_trips(
        fact.select("pulocationid", "vendorid", "passenger_count", "trip_distance", "fare_amount",
                    "tip_amount", "total_amount"),
        zones,
    )
    return (
        trips.groupBy("borough")
        .agg(
            rounded_mean("passenger_count", 1).alias("avg_passenger_count"),
            rounded_mean("trip_distance", 2).alias("avg_trip_distance"),
            rounded_mean("fare_amount", 2).alias("avg_fare_amount"),
            rounded_mean("tip_amount", 2).alias("avg_tip_amount"),
            rounded_mean("total_amount", 2).alias("avg_total_amount"),
            _ride_measure(legacy).alias("avg_ride_count"),
        )
        .orderBy(F.asc_nulls_last("avg_ride_count"), F.asc_nulls_last("borough"))
    )


def rides_by_hour_borough(fact: DataFrame, zones: DataFrame, legacy: bool = False) -> DataFrame:
    """Rides per pickup hour, time of day, day of week and city borough, busiest first."""
    trips = _city_trips(fact.select("pulocationid", "vendorid", "hour", "timeofday", "day_of_week"), zones)
    keys = ["hour_of_day", "time_of_day", "day_of_week", "borough"]
    return (
        trips.groupBy(
            F.col("hour").alias("hour_of_day"),
            F.col("timeofday").alias("time_of_day"),
            F.col("day_of_week"),
            F.col("borough"),
        )
        .agg(_ride_measure(legacy).alias("ride_count"))
        .orderBy(F.desc_nulls_last("ride_count"), *[F.asc_nulls_last(k) for k in keys])
    )


def pickup_counts_by_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per borough and zone name (unordered); ids sharing a name merge."""
    trips = join_pickup_zone(fact.select("pulocationid"), zones)
    return trips.groupBy("borough", "zone").agg(F.count(F.lit(1)).alias("num_of_pickups"))


def pickups_by_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per borough and zone name, all boroughs, busiest first."""
    return pickup_counts_by_zone(fact, zones).orderBy(
        F.desc_nulls_last("num_of_pickups"), F.asc_nulls_last("borough"), F.asc_nulls_last("zone")
    )


def filter_airport_bound(trips: DataFrame) -> DataFrame:
    """Trips dropped at an airport whose pickup zone is not itself an airport."""
    return trips.where(
        F.col("dolocationid").isin(list(AIRPORT_LABELS)) & ~F.col("zone").isin(AIRPORT_ZONE_NAMES)
    )


def airport_pickups(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Airport-bound pickups per borough, pickup zone name and airport, busiest first."""
    bound = fact.select("pulocationid", "dolocationid").where(F.col("dolocationid").isin(list(AIRPORT_LABELS)))
    non_airport_zones = zones.where(~F.col("zone").isin(AIRPORT_ZONE_NAMES))
    trips = filter_airport_bound(join_pickup_zone(bound, non_airport_zones))
    return (
        trips.groupBy("borough", F.col("zone").alias("pickup_zone"), "dolocationid")
        .agg(F.count(F.lit(1)).alias("num_of_pickups"))
        .withColumn("airport_dropoff", airport_label("dolocationid"))
        .orderBy(
            F.desc_nulls_last("num_of_pickups"),
            F.asc_nulls_last("borough"),
            F.asc_nulls_last("pickup_zone"),
            F.asc_nulls_last("dolocationid"),
        )
    )


def outliers_by_location(outliers: DataFrame) -> DataFrame:
    """Possible-fraud trips per pickup zone id, in id order."""
    return (
        outliers.groupBy("pulocationid")
        .agg(F.count(F.lit(1)).alias("num_outliers"))
        .orderBy(F.asc_nulls_last("pulocationid"))
    )


def outlier_rate_by_zone(conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """Share of each pickup zone's valid-year trips that are possible fraud.

    Raw outlier counts per zone mostly follow traffic; dividing by the zone's
    trips ranks zones by risk instead. Trips and outliers are counted in one
    pass (a conditional count); zone labels come from a size-checked
    broadcast join and are NULL for ids without a zone row. Rows are ordered
    by descending rate, then zone id.
    """
    per_zone = (
        filter_valid_years(conformed)
        .groupBy("pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(outlier_condition()).alias("outliers"))
    )
    labels = join_pickup_zone(per_zone, zones, keep_unmatched=True)
    return labels.select(
        "pulocationid",
        "borough",
        "zone",
        "trips",
        "outliers",
        (F.col("outliers") / F.col("trips")).alias("outlier_rate"),
    ).orderBy(F.desc_nulls_last("outlier_rate"), F.asc_nulls_last("pulocationid"))


def fraud_by_date(outliers: DataFrame) -> DataFrame:
    """Total fare of possible-fraud trips per pickup date, in date order."""
    return (
        outliers.groupBy("day_of_month", "month", "year")
        .agg(F.sum("fare_amount").alias("total_fare_amount"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.asc_nulls_last("day_of_month"))
    )


def sort_report(df: DataFrame, *keys: str, descending: bool = False) -> DataFrame:
    """Order a report by the given keys, NULLs last, in either direction."""
    order = F.desc_nulls_last if descending else F.asc_nulls_last
    return df.orderBy(*[order(k) for k in keys])


# --- DuckDB statements of the same results ----------------------------------

CITY_BOROUGHS_SQL = "('Bronx', 'Brooklyn', 'Queens', 'Staten Island', 'Manhattan')"

DURATION_BY_WEEKDAY_SQL = (
    "SELECT day_of_week, avg(trip_duration) AS avg_trip_duration FROM clean_trips GROUP BY day_of_week"
)
DURATION_BY_TIMEOFDAY_SQL = (
    "SELECT timeofday, avg(trip_duration) AS avg_trip_duration FROM clean_trips GROUP BY timeofday"
)
DURATION_BY_TAXI_TYPE_SQL = (
    "SELECT taxi_type, avg(trip_duration) AS avg_trip_duration FROM clean_trips GROUP BY taxi_type"
)
DISTANCE_BY_BOROUGH_SQL = """
SELECT z.borough, avg(t.trip_distance) AS avg_trip_distance
FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
GROUP BY z.borough
"""
DISTANCE_BY_TIMEOFDAY_SQL = (
    "SELECT timeofday, avg(trip_distance) AS avg_trip_distance FROM clean_trips GROUP BY timeofday"
)
DISTANCE_BY_TAXI_TYPE_SQL = (
    "SELECT taxi_type, avg(trip_distance) AS avg_trip_distance FROM clean_trips GROUP BY taxi_type"
)
FARE_BY_TIMEOFDAY_SQL = "SELECT timeofday, avg(fare_amount) AS avg_fare_amount FROM clean_trips GROUP BY timeofday"
FARE_BY_TAXI_TYPE_SQL = "SELECT taxi_type, avg(fare_amount) AS avg_fare_amount FROM clean_trips GROUP BY taxi_type"
FARE_BY_PAYMENT_TYPE_SQL = (
    "SELECT payment_type, avg(fare_amount) AS avg_fare_amount FROM clean_trips GROUP BY payment_type"
)
CONGESTION_BY_HOUR_SQL = """
SELECT hour, count(*) AS total_rides, avg(trip_duration) AS avg_trip_duration
FROM clean_trips GROUP BY hour ORDER BY hour
"""
CONGESTION_BY_WEEKDAY_ZONE_SQL = """
SELECT day_of_week, pulocationid, count(*) AS total_rides, avg(trip_duration) AS avg_trip_duration
FROM clean_trips GROUP BY day_of_week, pulocationid ORDER BY pulocationid, day_of_week
"""
PASSENGER_DEMAND_SQL = """
SELECT day_of_week, timeofday, pulocationid, count(*) AS total_rides
FROM clean_trips GROUP BY day_of_week, timeofday, pulocationid
"""


def _rounded_mean_sql(column: str, digits: int) -> str:
    """Exact mean rounded half away from zero, in whole-number arithmetic."""
    unscaled = f"CAST(sum(CAST({column} AS DECIMAL(38, 10))) * 10000000000 AS HUGEINT)"
    n = f"CAST(count({column}) AS HUGEINT)"
    return (
        f"CASE WHEN count({column}) > 0 THEN CAST(sign({unscaled}) * "
        f"((abs({unscaled}) * {2 * 10**digits} + {n} * 10000000000) // ({n} * 20000000000)) AS DOUBLE) "
        f"/ {10**digits} END"
    )


def _borough_trip_stats_sql(ride_measure: str) -> str:
    return f"""
SELECT z.borough,
       {_rounded_mean_sql("t.passenger_count", 1)} AS avg_passenger_count,
       {_rounded_mean_sql("t.trip_distance", 2)} AS avg_trip_distance,
       {_rounded_mean_sql("t.fare_amount", 2)} AS avg_fare_amount,
       {_rounded_mean_sql("t.tip_amount", 2)} AS avg_tip_amount,
       {_rounded_mean_sql("t.total_amount", 2)} AS avg_total_amount,
       CAST({ride_measure} AS BIGINT) AS avg_ride_count
FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
WHERE z.borough IN {CITY_BOROUGHS_SQL}
GROUP BY z.borough
ORDER BY avg_ride_count, z.borough
"""


BOROUGH_TRIP_STATS_SQL = _borough_trip_stats_sql("count(*)")
BOROUGH_TRIP_STATS_LEGACY_SQL = _borough_trip_stats_sql("sum(t.vendorid)")


def _rides_by_hour_borough_sql(ride_measure: str) -> str:
    return f"""
SELECT t.hour AS hour_of_day, t.timeofday AS time_of_day, t.day_of_week, z.borough,
       CAST({ride_measure} AS BIGINT) AS ride_count
FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
WHERE z.borough IN {CITY_BOROUGHS_SQL}
GROUP BY t.hour, t.timeofday, t.day_of_week, z.borough
ORDER BY ride_count DESC, hour_of_day, time_of_day, day_of_week, borough
"""


RIDES_BY_HOUR_BOROUGH_SQL = _rides_by_hour_borough_sql("count(*)")
RIDES_BY_HOUR_BOROUGH_LEGACY_SQL = _rides_by_hour_borough_sql("sum(t.vendorid)")

PICKUPS_BY_ZONE_SQL = """
SELECT z.borough, z.zone, count(*) AS num_of_pickups
FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
GROUP BY z.borough, z.zone
ORDER BY num_of_pickups DESC, z.borough, z.zone
"""
AIRPORT_PICKUPS_SQL = """
SELECT z.borough, z.zone AS pickup_zone, t.dolocationid, count(*) AS num_of_pickups,
       CASE t.dolocationid WHEN 1 THEN 'Newark Airport (EWR)' WHEN 132 THEN 'JFK Airport (JFK)'
            WHEN 138 THEN 'LaGuardia Airport (LGA)' END AS airport_dropoff
FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
WHERE t.dolocationid IN (1, 132, 138)
  AND z.zone NOT IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
GROUP BY z.borough, z.zone, t.dolocationid
ORDER BY num_of_pickups DESC, z.borough, pickup_zone, t.dolocationid
"""
OUTLIERS_BY_LOCATION_SQL = """
SELECT pulocationid, count(*) AS num_outliers FROM outlier_trips GROUP BY pulocationid ORDER BY pulocationid
"""
OUTLIER_RATE_BY_ZONE_SQL = """
SELECT t.pulocationid, z.borough, z.zone, t.trips, t.outliers, t.outliers / t.trips AS outlier_rate
FROM (SELECT pulocationid, count(*) AS trips,
             count(*) FILTER (WHERE coalesce(fare_amount > 150, false) OR coalesce(trip_distance >= 60, false))
                 AS outliers
      FROM conformed_trips WHERE year > 2009 GROUP BY pulocationid) t
LEFT JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
ORDER BY outlier_rate DESC, t.pulocationid
"""
FRAUD_BY_DATE_SQL = """
SELECT day_of_month, month, year, sum(fare_amount) AS total_fare_amount
FROM outlier_trips GROUP BY day_of_month, month, year ORDER BY year, month, day_of_month
"""
