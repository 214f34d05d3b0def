"""Collision counts and the borough-hour price increase derived from them.

The price increase of a borough-hour is its share of all collisions, in
percent, rounded to two decimals with exact halves going to the even
neighbour. The share is computed in integer arithmetic (count * 10000
divided by the total, remainder compared with half the total), so the
rounding decision is exact and never depends on floating-point noise. The
total is a scalar subquery over the same counts; no row passes through the
Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import crash_hour


def count_collisions(crashes: DataFrame) -> DataFrame:
    """``collisions``: reports carrying a collision id, repeats included."""
    return crashes.agg(F.count("collision_id").alias("collisions"))


def with_crash_hour(crashes: DataFrame) -> DataFrame:
    """Crashes with an integer ``hour`` read from the typed clock text (NULL if unreadable)."""
    return crashes.withColumn("hour", crash_hour("crash_time"))


def collisions_by_borough_hour(crashes: DataFrame) -> DataFrame:
    """Collision count per borough and hour; rows with a NULL borough or hour are dropped."""
    return (
        with_crash_hour(crashes)
        .where(F.col("borough").isNotNull() & F.col("hour").isNotNull())
        .groupBy("borough", "hour")
        .agg(F.count("collision_id").alias("avg_collision_count"))
    )


def rounded_percent(count: Column, total: Column) -> Column:
    """``count * 100 / total`` rounded to 2 decimals, exact halves to even.

    Works on whole numbers: q, r = divmod(count * 10000, total); q goes up
    when 2r > total, or when 2r == total and q is odd. NULL when total is 0.
    """
    scaled = count.cast("bigint") * F.lit(10000)
    total = total.cast("bigint")
    r = F.pmod(scaled, total)
    q = ((scaled - r) / total).cast("bigint")
    twice_r = r * 2
    up = (twice_r > total) | ((twice_r == total) & (q % 2 == 1))
    return F.when(total != 0, (q + F.when(up, 1).otherwise(0)) / F.lit(100.0))


def collision_pricing(crashes: DataFrame, total: int | None = None) -> DataFrame:
    """Per (borough, hour): ``avg_collision_count`` and ``percent_increase``.

    The denominator is the sum of the counts unless ``total`` is given.
    ``borough`` is kept exactly as stored.
    """
    counts = collisions_by_borough_hour(crashes)
    denominator = F.lit(int(total)) if total is not None else counts.agg(F.sum("avg_collision_count")).scalar()
    return counts.select(
        "borough",
        "hour",
        "avg_collision_count",
        rounded_percent(F.col("avg_collision_count"), denominator).alias("percent_increase"),
    )


def pricing_checksum(prices: DataFrame) -> DataFrame:
    """``total_percent_increase``: the sum of the rounded percentages (about 100)."""
    return prices.agg(F.sum("percent_increase").alias("total_percent_increase"))


def pricing_for_borough(prices: DataFrame, borough: str = "BRONX") -> DataFrame:
    """One borough's rows of the price table (exact text match)."""
    return prices.where(F.col("borough") == F.lit(borough))


def rank_price_increases(prices: DataFrame) -> DataFrame:
    """Borough-hours from the largest to the smallest increase, ties by borough and hour."""
    return prices.orderBy(
        F.desc_nulls_last("percent_increase"), F.asc_nulls_last("borough"), F.asc_nulls_last("hour")
    )


def pricing_view(price_table: DataFrame) -> DataFrame:
    """The loaded price table's four columns, unchanged."""
    return price_table.select("borough", "hour", "avg_collision_count", "percent_increase")


def _filtered(crashes: DataFrame, borough: str | None, weekday: str | None) -> DataFrame:
    out = crashes
    if borough is not None:
        out = out.where(F.col("borough") == F.lit(borough))
    if weekday is not None:
        out = out.where(F.dayname("crash_date") == F.lit(weekday))
    return out


def collisions_by_borough(crashes: DataFrame) -> DataFrame:
    """Collision count and share of all collisions per borough (NULL is a group)."""
    counts = crashes.groupBy("borough").agg(F.count("collision_id").alias("collisions"))
    total = counts.agg(F.sum("collisions")).scalar()
    return counts.select(
        "borough", "collisions", F.when(total != 0, F.col("collisions") / total).alias("share")
    )


def collisions_by_zip(crashes: DataFrame, borough: str | None = None, weekday: str | None = None) -> DataFrame:
    """Collision count per ZIP code, optionally for one borough and day of week."""
    return (
        _filtered(crashes, borough, weekday)
        .groupBy(F.col("zip_code").cast("bigint").alias("zip_code"))
        .agg(F.count("collision_id").alias("collisions"))
    )


def collisions_by_hour(crashes: DataFrame, borough: str | None = None, weekday: str | None = None) -> DataFrame:
    """Collision count per hour of day (NULL hour is a group), with the same filters."""
    return (
        with_crash_hour(_filtered(crashes, borough, weekday))
        .groupBy("hour")
        .agg(F.count("collision_id").alias("collisions"))
    )


# --- DuckDB statements of the same results ----------------------------------

CRASH_HOUR_SQL = r"""
CASE WHEN regexp_matches(crash_time, '^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$')
      AND CAST(regexp_extract(crash_time, '^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$', 1) AS INTEGER) <= 23
      AND CAST(regexp_extract(crash_time, '^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$', 2) AS INTEGER) <= 59
      AND coalesce(CAST(nullif(regexp_extract(crash_time, '^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$', 3), '')
                        AS INTEGER), 0) <= 59
     THEN CAST(regexp_extract(crash_time, '^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$', 1) AS INTEGER) END
"""

COUNT_COLLISIONS_SQL = "SELECT count(collision_id) AS collisions FROM crash_data"

COLLISION_PRICING_SQL = f"""
WITH counts AS (
  SELECT borough, hour, count(collision_id) AS avg_collision_count
  FROM (SELECT borough, collision_id, {CRASH_HOUR_SQL} AS hour FROM crash_data)
  WHERE borough IS NOT NULL AND hour IS NOT NULL
  GROUP BY borough, hour
)
SELECT borough, hour, avg_collision_count,
       CAST(q + CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
           AS percent_increase
FROM (
  SELECT *, (avg_collision_count * 10000) // total AS q, (avg_collision_count * 10000) % total AS r
  FROM counts, (SELECT CAST(sum(avg_collision_count) AS BIGINT) AS total FROM counts)
)
"""

PRICING_CHECKSUM_SQL = (
    f"WITH prices AS ({COLLISION_PRICING_SQL}) SELECT sum(percent_increase) AS total_percent_increase FROM prices"
)
BOROUGH_PRICING_SQL = f"WITH prices AS ({COLLISION_PRICING_SQL}) SELECT * FROM prices WHERE borough = 'BRONX'"
RANK_PRICE_INCREASES_SQL = (
    f"WITH prices AS ({COLLISION_PRICING_SQL}) SELECT * FROM prices ORDER BY percent_increase DESC, borough, hour"
)
PRICING_VIEW_SQL = f"""
WITH prices AS ({COLLISION_PRICING_SQL})
SELECT borough, hour, CAST(avg_collision_count AS INTEGER) AS avg_collision_count, percent_increase FROM prices
"""
COLLISIONS_BY_BOROUGH_SQL = """
WITH counts AS (SELECT borough, count(collision_id) AS collisions FROM crash_data GROUP BY borough)
SELECT borough, collisions,
       CASE WHEN (SELECT sum(collisions) FROM counts) <> 0
            THEN collisions / (SELECT sum(collisions) FROM counts) END AS share
FROM counts
"""
COLLISIONS_BY_ZIP_SQL = (
    "SELECT CAST(zip_code AS BIGINT) AS zip_code, count(collision_id) AS collisions FROM crash_data GROUP BY 1"
)
COLLISIONS_BY_HOUR_SQL = f"""
SELECT hour, count(collision_id) AS collisions
FROM (SELECT collision_id, {CRASH_HOUR_SQL} AS hour FROM crash_data) GROUP BY hour
"""
