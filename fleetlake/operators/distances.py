"""Distances between places and subway entrances.

Distances are great-circle miles on a sphere. A point counts if it lies on the
globe and isn't (0, 0), which recorders write when they have no position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
# A pickup this far from any entrance, or farther, takes the whole adjustment.
REACH_MILES = 0.5
MOST_PERCENT = 10.0
# Height of a grid cell.
CELL_MILES = 0.5
CELL_DEGREES = math.degrees(CELL_MILES / EARTH_RADIUS_MILES)


def is_position(latitude: Column, longitude: Column) -> Column:
    """Whether a point counts; NULL or false for NULL, NaN and (0, 0)."""
    return latitude.between(-90, 90) & longitude.between(-180, 180) & ((latitude != 0) | (longitude != 0))


def miles_between(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    north = F.sin(F.radians(other_latitude - latitude) / 2)
    east = F.sin(F.radians(other_longitude - longitude) / 2)
    half_chord = north * north + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * east * east
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(F.lit(1.0), half_chord)))


def entrance_points(entrances: DataFrame) -> DataFrame:
    """Distinct ``station_name``, ``latitude`` and ``longitude`` of the entrances that have a position."""
    latitude, longitude = F.col("entrance_latitude").cast("double"), F.col("entrance_longitude").cast("double")
    points = entrances.select("station_name", latitude.alias("latitude"), longitude.alias("longitude"))
    return points.where(is_position(F.col("latitude"), F.col("longitude"))).distinct()


def zone_centroid_distances(zones: DataFrame, centroids: DataFrame, entrances: DataFrame) -> DataFrame:
    """Each zone's nearest subway entrance, however far away, and its distance in miles.

    Of several equally near entrances the first station name counts. Both
    columns are NULL for a zone without a centroid. The zones are held
    against all entrances; tasks keep only the nearest one for each zone.
    """
    latitude, longitude = F.col("centroid_latitude"), F.col("centroid_longitude")
    placed = centroids.where(is_position(latitude, longitude)).select("locationid", latitude, longitude)
    distance = miles_between(latitude, longitude, F.col("latitude"), F.col("longitude"))
    nearest = (
        placed.crossJoin(entrance_points(entrances))
        .groupBy("locationid")
        .agg(F.min(F.struct(distance.alias("distance"), "station_name")).alias("nearest"))
    )
    return zones.join(nearest, "locationid", "left").select(
        zones.locationid,
        "borough",
        "zone",
        F.col("nearest.station_name").alias("nearest_station"),
        F.col("nearest.distance").alias("subway_distance"),
    )


def nearest_by_cell(cells: DataFrame, entrances: DataFrame) -> DataFrame:
    """For each ``cell_row`` and ``cell_column`` of ``cells``, the ``entrances`` that can be the nearest one to a point in it.

    No point of a cell is farther from its centre than ``CELL_MILES``. So the
    entrance nearest to the point is at most twice that farther from the centre
    than the entrance nearest to the centre.
    """
    points = entrance_points(entrances).select("latitude", "longitude").distinct()
    latitude, longitude = ((F.col(at) + 0.5) * CELL_DEGREES for at in ("cell_row", "cell_column"))
    distance = miles_between(latitude, longitude, F.col("latitude"), F.col("longitude"))
    least = cells.crossJoin(points).groupBy("cell_row", "cell_column").agg(F.min(distance).alias("least"))
    possible = least.crossJoin(points).where(distance <= F.col("least") + 2 * CELL_MILES)
    return possible.groupBy("cell_row", "cell_column").agg(F.collect_list(F.struct("latitude", "longitude")).alias("entrances"))


def subway_distance_adjustment(
    trips: DataFrame, entrances: DataFrame, reach: float = REACH_MILES, most_percent: float = MOST_PERCENT
) -> DataFrame:
    """Raise each fare by how far the pickup point lies from the nearest subway entrance.

    ``subway_distance`` is the distance in miles, however far the entrance is.
    The increase grows evenly from nothing at an entrance to ``most_percent``
    at ``reach`` miles and stays there beyond. Refunds change by the same
    percentage as fares, so that they still cancel out. A trip without a
    pickup position keeps its fare and has no distance. Repeated deliveries
    of a trip count once. Without any entrance all distances are NULL and
    trips with a position take the whole increase.

    Only the grid cells that have pickups are held against all entrances.
    Trips look up the few entrances that their cell leaves, and are shuffled
    to remove repeats and, if the cells are too many to broadcast, to meet them.
    """
    latitude, longitude = F.col("pickup_latitude"), F.col("pickup_longitude")
    known = F.coalesce(is_position(latitude, longitude), F.lit(False))
    cell = {"cell_row": F.when(known, F.floor(latitude / CELL_DEGREES)), "cell_column": F.when(known, F.floor(longitude / CELL_DEGREES))}
    cells = trips.where(known).select(*(at.alias(name) for name, at in cell.items())).distinct()
    placed = (
        trips.select("trip_id", "taxi_type", "pickup_datetime", "pulocationid", "pickup_latitude", "pickup_longitude", "fare_amount")
        .dropDuplicates(["trip_id"])
        .withColumns({"known": known, **cell})
    )
    distances = F.transform("entrances", lambda e: miles_between(latitude, longitude, e.latitude, e.longitude))
    counted = F.least(F.coalesce("subway_distance", F.lit(reach)), F.lit(reach))
    return (
        placed.join(nearest_by_cell(cells, entrances), ["cell_row", "cell_column"], "left")
        .withColumn("subway_distance", F.array_min(distances))
        .withColumn("percent_increase", F.when(F.col("known"), most_percent * counted / reach).otherwise(0.0))
        .select(
            "trip_id",
            "taxi_type",
            "pickup_datetime",
            "pulocationid",
            "fare_amount",
            "subway_distance",
            "percent_increase",
            (F.col("fare_amount") * (1 + F.col("percent_increase") / 100)).alias("adjusted_fare"),
        )
    )


# --- DuckDB statements of the same results ----------------------------------

_ENTRANCES_SQL = """entrances AS (
  SELECT DISTINCT station_name, CAST(entrance_latitude AS DOUBLE) AS lat, CAST(entrance_longitude AS DOUBLE) AS lon
  FROM subway_data
  WHERE entrance_latitude BETWEEN -90 AND 90 AND entrance_longitude BETWEEN -180 AND 180
    AND (entrance_latitude <> 0 OR entrance_longitude <> 0)
)"""
_MILES_SQL = """2 * 3958.8 * asin(sqrt(least(1.0, pow(sin(radians(e.lat - p.lat) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lon - p.lon) / 2), 2))))"""
ZONE_CENTROID_DISTANCES_SQL = f"""
WITH {_ENTRANCES_SQL}, placed AS (
  SELECT locationid, centroid_latitude AS lat, centroid_longitude AS lon FROM zone_centroids
  WHERE centroid_latitude BETWEEN -90 AND 90 AND centroid_longitude BETWEEN -180 AND 180
    AND (centroid_latitude <> 0 OR centroid_longitude <> 0)
), ranked AS (
  SELECT locationid, station_name, miles, row_number() OVER (PARTITION BY locationid ORDER BY miles, station_name) AS place
  FROM (SELECT p.locationid, e.station_name, {_MILES_SQL} AS miles FROM placed p, entrances e)
)
SELECT z.locationid, z.borough, z.zone, r.station_name AS nearest_station, r.miles AS subway_distance
FROM dim_zone_lookup z LEFT JOIN ranked r ON z.locationid = r.locationid AND r.place = 1
"""
SUBWAY_DISTANCE_ADJUSTMENT_SQL = f"""
WITH {_ENTRANCES_SQL}, trips AS (
  SELECT DISTINCT trip_id, taxi_type, pickup_datetime, pulocationid, fare_amount, pickup_latitude AS lat,
         pickup_longitude AS lon,
         coalesce(pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
                  AND (pickup_latitude <> 0 OR pickup_longitude <> 0), false) AS known
  FROM gps_tripdata
), nearest AS (
  SELECT p.trip_id, min({_MILES_SQL}) AS miles FROM trips p, entrances e WHERE p.known GROUP BY p.trip_id
), raised AS (
  SELECT t.*, miles AS subway_distance,
         CASE WHEN known THEN 10.0 * least(coalesce(miles, 0.5), 0.5) / 0.5 ELSE 0 END AS percent_increase
  FROM trips t LEFT JOIN nearest n ON t.trip_id = n.trip_id
)
SELECT trip_id, taxi_type, pickup_datetime, pulocationid, fare_amount, subway_distance,
       CAST(percent_increase AS DOUBLE) AS percent_increase,
       CAST(fare_amount * (1 + percent_increase / 100) AS DOUBLE) AS adjusted_fare
FROM raised
"""
