"""How cabs get from zone to zone: fastest paths, and the wait for the next fare.

Both reduce the trips to small keyed rows first. Paths are found over zone
pairs, of which there are as many however many trips are stored. Waits are
found within one zone and hour at a time; what lies beyond the hour is carried
over from a table of each hour's first pickup, so that a busy zone is spread
over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import wall_clock_micros
from fleetlake.sources.workspace import materialize

HOUR = 3_600_000_000  # microseconds


def route_times(fact: DataFrame) -> DataFrame:
    """Mean minutes of the trips between two zones; trips without a positive duration are left out."""
    timed = fact.where((F.col("trip_duration") > 0) & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    return timed.groupBy(F.col("pulocationid").alias("origin"), F.col("dolocationid").alias("destination")).agg(F.avg("trip_duration").alias("minutes"))


def fastest_paths(routes: DataFrame) -> DataFrame:
    """The fastest way between any two places, directly or through others.

    ``routes`` has one row for each ``origin`` and ``destination`` with a
    direct route, and the positive ``minutes`` it takes. Returns a row for
    each pair of different places joined by a path: its ``total_minutes``, the
    ``direct_minutes`` (null without a direct route), and ``path``, the places
    in order.

    Each round joins the best known paths end to end and keeps the least sum
    of each pair, so that after n rounds all paths of up to 2 ** n routes have
    been weighed. It stops when no pair gets faster. Only sums and the place
    in the middle take part in the large aggregation; the paths themselves are
    put together for the winners.
    """
    spark = routes.sparkSession
    direct = routes.where("origin <> destination").select("origin", "destination", F.col("minutes").cast("double"))
    best = materialize(direct.withColumn("path", F.array("origin", "destination")), "zone-routes")
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        first = best.select("origin", F.col("destination").alias("middle"), F.col("minutes").alias("before"))
        second = best.select(F.col("origin").alias("middle"), "destination", F.col("minutes").alias("after"))
        # The stored paths are few rows in few files; their combinations are many.
        joined = first.repartition(parallel, "origin").join(second, "middle").where("origin <> destination")
        both = F.col("before") + F.col("after")
        shortest = joined.groupBy("origin", "destination").agg(F.min(both).alias("minutes"), F.min_by("middle", both).alias("middle"))
        known = best.select("origin", "destination", F.col("minutes").alias("old"))
        faster = shortest.join(known, ["origin", "destination"], "left").where("old IS NULL OR minutes < old")
        changed = materialize(faster.drop("old"), "faster-pairs")
        if changed.isEmpty():
            break
        to_middle = best.select("origin", F.col("destination").alias("middle"), F.col("path").alias("head"))
        from_middle = best.select(F.col("origin").alias("middle"), "destination", F.col("path").alias("tail"))
        path = F.concat("head", F.slice("tail", 2, F.size("tail") - 1))
        found = changed.join(to_middle, ["origin", "middle"]).join(from_middle, ["middle", "destination"]).select("origin", "destination", "minutes", path.alias("path"))
        best = materialize(best.join(changed, ["origin", "destination"], "left_anti").unionByName(found), "zone-paths")
    minutes = direct.withColumnRenamed("minutes", "direct_minutes")
    return best.join(minutes, ["origin", "destination"], "left").select("origin", "destination", F.col("minutes").alias("total_minutes"), "direct_minutes", "path")


def next_fare_wait(fact: DataFrame) -> DataFrame:
    """For each zone and hour of the day, how long cabs wait there for a fare after dropping one off.

    The next fare after a dropoff is the earliest pickup in the zone at or
    after its time. Several dropoffs may have the same one. ``median_wait`` is
    in minutes, over the dropoffs that a pickup follows;
    ``without_next_fare`` counts the others. Trips without a positive duration
    are no dropoffs, but their pickups count.
    """
    nothing, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = F.array(
        F.struct(F.col("pulocationid").alias("zone"), wall_clock_micros("pickup_datetime").alias("at"), F.lit(True).alias("pickup"), nothing.alias("dropoffs")),
        F.struct(F.col("dolocationid").alias("zone"), wall_clock_micros("dropoff_datetime").alias("at"), F.lit(False).alias("pickup"), one.alias("dropoffs")),
    )
    # A trip's dropoff comes second and is left out where the trip took no time.
    events = fact.select(F.inline(F.when(F.col("trip_duration") > 0, both).otherwise(F.slice(both, 1, 1)))).where("zone IS NOT NULL AND at IS NOT NULL")
    slot = F.floor(F.col("at") / HOUR)
    moments = materialize(
        events.groupBy("zone", slot.alias("slot"), "at").agg(F.max("pickup").alias("pickup"), F.sum("dropoffs").alias("dropoffs")),
        "zone-moments",
    )
    pickup = F.when(F.col("pickup"), F.col("at"))
    later_slots = Window.partitionBy("zone").orderBy(F.col("slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = moments.groupBy("zone", "slot").agg(F.min(pickup).alias("first")).select("zone", "slot", F.min("first").over(later_slots).alias("beyond"))
    from_here = Window.partitionBy("zone", "slot").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = moments.withColumn("next", F.min(pickup).over(from_here)).where("dropoffs > 0").join(beyond, ["zone", "slot"])
    wait = F.coalesce("next", "beyond") - F.col("at")
    waits = followed.groupBy("zone", F.pmod("slot", F.lit(24)).cast("int").alias("hour"), wait.alias("wait")).agg(F.sum("dropoffs").alias("n"))
    group = Window.partitionBy("zone", "hour")
    ranked = waits.withColumn("counted", F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))).over(group)).withColumn(
        "up_to", F.sum("n").over(group.orderBy(F.asc_nulls_last("wait")))
    )
    middle = [F.min(F.when(2 * F.col("up_to") >= F.col("counted") + i, F.col("wait"))) for i in (0, 1)]
    # For an even number these are the two middle values, for an odd one the same value twice.
    return ranked.groupBy(F.col("zone").alias("dolocationid"), "hour").agg(
        F.sum("n").alias("dropoffs"),
        F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("n"))), F.lit(0)).alias("without_next_fare"),
        ((middle[0] + middle[1]) / 2 / (HOUR / 60)).alias("median_wait"),
    )


# --- DuckDB statement of the same result -------------------------------------

NEXT_FARE_WAIT_SQL = """
WITH dropoffs AS (
  SELECT dolocationid, dropoff_datetime FROM clean_trips WHERE trip_duration > 0
), pickups AS (
  SELECT DISTINCT pulocationid, pickup_datetime FROM clean_trips
), waits AS (
  SELECT d.dolocationid, CAST(hour(d.dropoff_datetime) AS INTEGER) AS hour,
         (epoch_us(p.pickup_datetime) - epoch_us(d.dropoff_datetime)) / 60000000 AS wait
  FROM dropoffs d ASOF LEFT JOIN pickups p
    ON d.dolocationid = p.pulocationid AND d.dropoff_datetime <= p.pickup_datetime
)
SELECT dolocationid, hour, count(*) AS dropoffs, count(*) - count(wait) AS without_next_fare, median(wait) AS median_wait
FROM waits GROUP BY 1, 2
"""
