"""Queries behind the demand, collision, route and subway dashboards.

Every query aggregates before it joins: daily counts before their mean,
per-(route, hour) counts before the busiest hour is picked, per-key ride
and collision counts before they are put side by side. Joins therefore only
ever see aggregated rows, and no group is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_pickup_zone
from fleetlake.operators.pricing import CRASH_HOUR_SQL, with_crash_hour
from fleetlake.operators.reports import airport_pickups, filter_city_boroughs, pickup_counts_by_zone


def avg_rides_by_weekday_period(fact: DataFrame) -> DataFrame:
    """Mean daily ride count per day of week and time of day.

    Only dates with at least one ride in the period are averaged; a date
    without rides is not counted as zero.
    """
    daily = fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "day_of_week", "timeofday").agg(
        F.count(F.lit(1)).alias("rides")
    )
    return daily.groupBy("day_of_week", "timeofday").agg(F.avg("rides").alias("avg_daily_rides"))


def rides_vs_collisions(fact: DataFrame, zones: DataFrame, crashes: DataFrame) -> DataFrame:
    """Ride and collision counts side by side per borough, day of week and hour.

    Ride keys use the upper-cased pickup borough (city boroughs only), the
    trip's day of week and its hour as an integer; collision keys use the
    stored borough, the day of the crash date and the hour read from the
    clock text. A side without the key counts 0.
    """
    city = filter_city_boroughs(zones)
    rides = (
        join_pickup_zone(fact.select("pulocationid", "day_of_week", "hour"), city)
        .groupBy(
            F.upper("borough").alias("borough"),
            F.col("day_of_week"),
            F.col("hour").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("ride_count"))
    )
    collisions = (
        with_crash_hour(crashes)
        .where(F.col("borough").isNotNull() & F.col("hour").isNotNull())
        .groupBy("borough", F.dayname("crash_date").alias("day_of_week"), "hour")
        .agg(F.count("collision_id").alias("collision_count"))
    )
    keys = ["borough", "day_of_week", "hour"]
    joined = rides.join(collisions, keys, "full")
    return joined.select(
        *keys,
        F.coalesce("ride_count", F.lit(0)).cast("bigint").alias("ride_count"),
        F.coalesce("collision_count", F.lit(0)).cast("bigint").alias("collision_count"),
    )


def shortest_routes(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone: trips and least and mean distance and duration.

    Only trips with a positive duration count. Zone names are NULL for ids
    without a zone row. Rows are ordered by the least distance, then the mean
    distance, then the ids.
    """
    # Conditional aggregates instead of a filter, so that these trips and those behind the
    # mean for imputed distances are the same and are deduplicated once.
    timed = F.col("trip_duration") > 0
    distance, duration = F.when(timed, F.col("trip_distance")), F.when(timed, F.col("trip_duration"))
    routes = (
        fact.groupBy("pulocationid", "dolocationid")
        .agg(
            F.count_if(timed).alias("trip_count"),
            F.min(distance).alias("min_trip_distance"),
            F.avg(distance).alias("avg_trip_distance"),
            F.min(duration).alias("min_trip_duration"),
            F.avg(duration).alias("avg_trip_duration"),
        )
        .where("trip_count > 0")
    )
    names = zones.select("locationid", "zone")
    pu = names.select(F.col("locationid").alias("pu_id"), F.col("zone").alias("pickup_zone"))
    do = names.select(F.col("locationid").alias("do_id"), F.col("zone").alias("dropoff_zone"))
    labelled = routes.join(pu, routes["pulocationid"] == pu["pu_id"], "left").join(
        do, routes["dolocationid"] == do["do_id"], "left"
    )
    return labelled.select(
        "pulocationid",
        "dolocationid",
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "min_trip_distance",
        "avg_trip_distance",
        "min_trip_duration",
        "avg_trip_duration",
    ).orderBy(
        F.asc_nulls_last("min_trip_distance"),
        F.asc_nulls_last("avg_trip_distance"),
        F.asc_nulls_last("pulocationid"),
        F.asc_nulls_last("dolocationid"),
    )


def route_peak_hour(fact: DataFrame) -> DataFrame:
    """Busiest pickup hour of each route; the earlier hour wins a tie.

    Counts per (route, hour) are aggregated first; the peak is then the
    maximum of (count, -hour) per route, a second small aggregate rather
    than a window over a possibly hot route.
    """
    per_hour = fact.groupBy("pulocationid", "dolocationid", F.col("hour").cast("int").alias("h")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_route = per_hour.groupBy("pulocationid", "dolocationid").agg(
        F.max(F.struct(F.col("n"), (-F.col("h")).alias("neg_h"))).alias("peak"),
        F.sum("n").alias("route_trips"),
    )
    return per_route.select(
        "pulocationid",
        "dolocationid",
        (-F.col("peak.neg_h")).cast("int").alias("peak_hour"),
        F.col("peak.n").alias("peak_hour_trips"),
        F.col("route_trips").cast("bigint").alias("route_trips"),
    )


def subway_zone_overlay(fact: DataFrame, zones: DataFrame, entrances: DataFrame) -> DataFrame:
    """Pickups per zone and subway entrance points as two labelled layers.

    No spatial matching is made: entrances are not assigned to zones.
    """
    pickups = pickup_counts_by_zone(fact, zones).select(
        F.lit("pickups").alias("layer"),
        "borough",
        "zone",
        "num_of_pickups",
        F.lit(None).cast("string").alias("station_name"),
        F.lit(None).cast("decimal(38,10)").alias("entrance_latitude"),
        F.lit(None).cast("decimal(38,10)").alias("entrance_longitude"),
    )
    points = entrances.select(
        F.lit("entrances").alias("layer"),
        F.col("borough").cast("string"),
        F.lit(None).cast("string").alias("zone"),
        F.lit(None).cast("bigint").alias("num_of_pickups"),
        F.col("station_name").cast("string"),
        F.col("entrance_latitude").cast("decimal(38,10)"),
        F.col("entrance_longitude").cast("decimal(38,10)"),
    )
    return pickups.unionByName(points)


def airport_zone_premium(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone's airport-bound pickups against its borough's median.

    ``airport_pickups`` sums a zone's pickups over the three airports;
    ``borough_median`` is the median of those sums over the borough's zones
    that have any; ``premium_ratio`` is their quotient. The median is an
    exact window aggregate over the per-zone rows of a borough - at most one
    row per zone name, so no window holds more than the zone lookup - which
    avoids joining the per-zone result back to a second copy of itself.
    """
    per_zone = (
        airport_pickups(fact, zones)
        .groupBy("borough", "pickup_zone")
        .agg(F.sum("num_of_pickups").cast("bigint").alias("airport_pickups"))
    )
    median = F.median("airport_pickups").over(Window.partitionBy("borough")).cast("double")
    return per_zone.select("borough", "pickup_zone", "airport_pickups", median.alias("borough_median")).select(
        "borough",
        "pickup_zone",
        "airport_pickups",
        "borough_median",
        (F.col("airport_pickups") / F.col("borough_median")).alias("premium_ratio"),
    )


# --- DuckDB statements of the same results ----------------------------------

AVG_RIDES_BY_WEEKDAY_PERIOD_SQL = """
SELECT day_of_week, timeofday, avg(rides) AS avg_daily_rides
FROM (SELECT CAST(pickup_datetime AS DATE) AS d, day_of_week, timeofday, count(*) AS rides
      FROM clean_trips GROUP BY 1, 2, 3)
GROUP BY day_of_week, timeofday
"""
RIDES_VS_COLLISIONS_SQL = r"""
WITH rides AS (
  SELECT upper(z.borough) AS borough, t.day_of_week, CAST(t.hour AS INTEGER) AS hour, count(*) AS ride_count
  FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
  WHERE z.borough IN ('Bronx', 'Brooklyn', 'Queens', 'Staten Island', 'Manhattan')
  GROUP BY 1, 2, 3
), crashes AS (
  SELECT borough, strftime(crash_date, '%a') AS day_of_week, {hour} AS hour, collision_id FROM crash_data
), collisions AS (
  SELECT borough, day_of_week, hour, count(collision_id) AS collision_count
  FROM crashes WHERE borough IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2, 3
)
SELECT coalesce(r.borough, c.borough) AS borough, coalesce(r.day_of_week, c.day_of_week) AS day_of_week,
       coalesce(r.hour, c.hour) AS hour, coalesce(r.ride_count, 0) AS ride_count,
       coalesce(c.collision_count, 0) AS collision_count
FROM rides r FULL OUTER JOIN collisions c
  ON r.borough = c.borough AND r.day_of_week = c.day_of_week AND r.hour = c.hour
""".replace("{hour}", CRASH_HOUR_SQL)
SHORTEST_ROUTES_SQL = """
SELECT r.pulocationid, r.dolocationid, pz.zone AS pickup_zone, dz.zone AS dropoff_zone, trip_count,
       min_trip_distance, avg_trip_distance, min_trip_duration, avg_trip_duration
FROM (SELECT pulocationid, dolocationid, count(*) AS trip_count, min(trip_distance) AS min_trip_distance,
             avg(trip_distance) AS avg_trip_distance, min(trip_duration) AS min_trip_duration,
             avg(trip_duration) AS avg_trip_duration
      FROM clean_trips WHERE trip_duration > 0 GROUP BY 1, 2) r
LEFT JOIN dim_zone_lookup pz ON r.pulocationid = pz.locationid
LEFT JOIN dim_zone_lookup dz ON r.dolocationid = dz.locationid
ORDER BY min_trip_distance, avg_trip_distance, r.pulocationid, r.dolocationid
"""
ROUTE_PEAK_HOUR_SQL = """
WITH per_hour AS (
  SELECT pulocationid, dolocationid, CAST(hour AS INTEGER) AS h, count(*) AS n FROM clean_trips GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pulocationid, dolocationid ORDER BY n DESC, h) AS rn,
         sum(n) OVER (PARTITION BY pulocationid, dolocationid) AS route_trips
  FROM per_hour
)
SELECT pulocationid, dolocationid, h AS peak_hour, n AS peak_hour_trips, CAST(route_trips AS BIGINT) AS route_trips
FROM ranked WHERE rn = 1
"""
SUBWAY_ZONE_OVERLAY_SQL = """
SELECT 'pickups' AS layer, z.borough, z.zone, count(*) AS num_of_pickups, CAST(NULL AS VARCHAR) AS station_name,
       CAST(NULL AS DECIMAL(38, 10)) AS entrance_latitude, CAST(NULL AS DECIMAL(38, 10)) AS entrance_longitude
FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
GROUP BY z.borough, z.zone
UNION ALL
SELECT 'entrances', borough, NULL, NULL, station_name, entrance_latitude, entrance_longitude FROM subway_data
"""
AIRPORT_ZONE_PREMIUM_SQL = """
WITH per_zone AS (
  SELECT z.borough, z.zone AS pickup_zone, count(*) AS airport_pickups
  FROM clean_trips t JOIN dim_zone_lookup z ON t.pulocationid = z.locationid
  WHERE t.dolocationid IN (1, 132, 138) AND z.zone NOT IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
  GROUP BY 1, 2
), medians AS (
  SELECT borough, CAST(quantile_cont(airport_pickups, 0.5) AS DOUBLE) AS borough_median FROM per_zone GROUP BY 1
)
SELECT p.borough, p.pickup_zone, p.airport_pickups, m.borough_median, p.airport_pickups / m.borough_median
       AS premium_ratio
FROM per_zone p JOIN medians m ON p.borough = m.borough
"""
