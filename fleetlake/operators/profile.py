"""Data-quality profiles of conformed trips, taken before cleaning.

All counts are single aggregates with map-side partial steps. The
frequency profile stacks the nine profiled columns into (name, value) pairs
inside each task and aggregates them in one scan. Exact percentiles are
computed without collecting the values anywhere: the distinct values and
their multiplicities are counted in parallel, split into value ranges of
similar size, and the rank of each value is found from per-range prefix
sums; only the few values at the requested ranks reach the final step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.workspace import materialize

# Probabilities of the published percentile profiles, with their column suffixes.
PROFILE_PROBABILITIES: list[tuple[float, str]] = [
    (0.25, "p25"),
    (0.5, "p50"),
    (0.75, "p75"),
    (0.8, "p80"),
    (0.95, "p95"),
    (0.99, "p99"),
    (0.995, "p99_5"),
    (0.999, "p99_9"),
    (0.9999, "p99_99"),
    (0.99999, "p99_999"),
]

# Code-like columns whose every value is counted.
DISCRETE_COLUMNS = [
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "taxi_type",
    "month",
    "trip_type",
]

# Measure columns summarised by mean and sample standard deviation.
CONTINUOUS_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "trip_duration",
    "average_speed",
]

# Least number of value ranges used to parallelise the prefix sums of exact
# percentiles, and the most distinct values one range should hold.
PERCENTILE_RANGES = 64
VALUES_PER_RANGE = 1_000_000
# Relative rank error of the approximate percentiles (1 / accuracy).
APPROX_ACCURACY = 100_000


def count_zero_distance(trips: DataFrame) -> DataFrame:
    """``zero_distance_trips``: trips whose distance is exactly 0."""
    return trips.where(F.col("trip_distance") == 0).agg(F.count(F.lit(1)).alias("zero_distance_trips"))


def count_long_trips(trips: DataFrame, over: float = 60.0) -> DataFrame:
    """``long_trips``: trips longer than ``over`` miles (strictly)."""
    return trips.where(F.col("trip_distance") > over).agg(F.count(F.lit(1)).alias("long_trips"))


def count_high_fares(trips: DataFrame, over: float = 300.0) -> DataFrame:
    """``high_fares``: trips with a fare above ``over`` (strictly)."""
    return trips.where(F.col("fare_amount") > over).agg(F.count(F.lit(1)).alias("high_fares"))


def passenger_histogram(trips: DataFrame) -> DataFrame:
    """Trips per passenger count, ascending with the NULL group last."""
    return (
        trips.groupBy(F.col("passenger_count").alias("pass_cnt"))
        .agg(F.count(F.lit(1)).alias("total_records"))
        .orderBy(F.asc_nulls_last("pass_cnt"))
    )


def trips_by_year(trips: DataFrame) -> DataFrame:
    """Trips per calendar year of the wall-clock pickup time."""
    return trips.groupBy(F.year("pickup_datetime").alias("year")).agg(F.count(F.lit(1)).alias("totals_by_year"))


def discrete_profile(trips: DataFrame, columns: Sequence[str] = DISCRETE_COLUMNS) -> DataFrame:
    """Frequency of every value (NULL included) of each column, in one scan.

    ``value`` is the value's text: integers in plain digits, doubles with a
    fractional part, strings as stored.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return (
        trips.select(F.inline(pairs))
        .groupBy("col_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def continuous_profile(trips: DataFrame, columns: Sequence[str] = CONTINUOUS_COLUMNS) -> DataFrame:
    """Mean and sample standard deviation per column, one row per column.

    One aggregate computes every statistic; its single row is then stacked
    into one row per column.
    """
    stats = trips.agg(
        *[F.avg(c).alias(f"a_{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    )
    labelled = {c: {"avg": f"a_{i}", "standard_deviation": f"s_{i}"} for i, c in enumerate(columns)}
    return stack_profiles(stats, labelled)


def stack_profiles(stats: DataFrame, labelled: dict[str, dict[str, str]]) -> DataFrame:
    """Turn one aggregate row into one row per profiled column.

    ``labelled`` maps each column name to ``{output field: aggregate column}``;
    the output has ``col_name`` followed by those fields. This is the
    ``UNION ALL`` of single-column profiles, computed from a single scan.
    """
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("col_name"), *[F.col(src).alias(dst) for dst, src in fields.items()])
            for name, fields in labelled.items()
        ]
    )
    return stats.select(F.inline(rows))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values ``v`` of ``column`` with their multiplicity ``cnt``."""
    c = F.col(column)
    return df.where(c.isNotNull()).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))


def _percentiles_from_counts(counts: DataFrame, stats: Column, probabilities: Sequence[float]) -> DataFrame:
    """Exact percentiles from distinct values ``v`` with multiplicities ``cnt``.

    ``stats`` is a one-row scalar subquery with fields ``n`` (number of
    values) and ``cuts`` (sorted cut points splitting the distinct values
    into ranges of similar size).
    """
    n = stats["n"]
    # Position of v among the sorted cuts = number of cuts below v.
    ranged = counts.withColumn(
        "range_id", F.array_position(F.sort_array(F.concat(stats["cuts"], F.array(F.col("v")))), F.col("v")) - 1
    )
    totals = ranged.groupBy("range_id").agg(F.sum("cnt").alias("range_cnt"))
    # One row per range: the bounded number of ranges fits one task.
    offsets = totals.select(
        "range_id",
        F.coalesce(
            F.sum("range_cnt").over(Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
    )
    within = Window.partitionBy("range_id").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    positioned = ranged.join(F.broadcast(offsets), "range_id").select(
        "v", "cnt", (F.col("offset") + F.coalesce(F.sum("cnt").over(within), F.lit(0))).alias("before")
    )
    wanted = []
    for p in probabilities:
        h = F.lit(float(p)) * (n - F.lit(1)).cast("double")
        wanted.append(F.struct(F.lit(float(p)).alias("p"), F.lit(0).alias("side"), F.floor(h).alias("rank")))
        wanted.append(F.struct(F.lit(float(p)).alias("p"), F.lit(1).alias("side"), F.ceil(h).alias("rank")))
    hits = positioned.select("v", "cnt", "before", F.explode(F.array(*wanted)).alias("t")).where(
        (F.col("t.rank") >= F.col("before")) & (F.col("t.rank") < F.col("before") + F.col("cnt"))
    )
    bounds = hits.groupBy(F.col("t.p").alias("probability")).agg(
        F.max(F.when(F.col("t.side") == 0, F.col("v"))).alias("lo"),
        F.max(F.when(F.col("t.side") == 1, F.col("v"))).alias("hi"),
    )
    h = F.col("probability") * (n - F.lit(1)).cast("double")
    return bounds.select(
        "probability", (F.col("lo") + (h - F.floor(h)) * (F.col("hi") - F.col("lo"))).alias("value")
    )


def _range_count(counts: DataFrame, least: int) -> int:
    """Enough ranges that none holds more than ``VALUES_PER_RANGE`` distinct values.

    Counts the rows of the already written value counts (a metadata-cheap job).
    """
    distinct = counts.count()
    return max(least, -(-distinct // VALUES_PER_RANGE))


def _count_stats(counts: DataFrame, ranges: int) -> Column:
    """One scalar subquery over the value counts: n, cut points and the value sum."""
    cut_probs = [i / ranges for i in range(1, ranges)]
    return counts.agg(
        F.struct(
            F.sum("cnt").alias("n"),
            F.percentile_approx("v", cut_probs, max(10_000, 100 * ranges)).alias("cuts"),
            F.sum(F.col("v") * F.col("cnt")).alias("total"),
        )
    ).scalar()


def exact_percentiles(
    df: DataFrame, column: str, probabilities: Sequence[float], ranges: int = PERCENTILE_RANGES
) -> DataFrame:
    """Exact interpolated percentiles of ``column``: rows ``(probability, value)``.

    With the n non-NULL values sorted as x0..x(n-1), repeats kept, and
    h = p * (n - 1), the value is x(floor h) + (h - floor h) * (x(ceil h) -
    x(floor h)). No rows are returned when n = 0.

    The values are never gathered in one place. Distinct values are counted
    in parallel and written once to the shared folder (this runs a job);
    approximate quantiles of the distinct values cut them into at least
    ``ranges`` value ranges of similar size; each range's prefix sums are
    computed in its own task, offset by the totals of the ranges before it.
    Each distinct value then checks which wanted ranks fall inside its run.
    """
    counts = materialize(value_counts(df, column), "value-counts")
    ranges = _range_count(counts, ranges)
    return _percentiles_from_counts(counts, _count_stats(counts, ranges), probabilities)


def percentile_profile(trips: DataFrame, column: str, ranges: int = PERCENTILE_RANGES) -> DataFrame:
    """One row: the mean, median and exact percentiles of ``column``.

    Columns: ``avg_<c>``, ``median_<c>`` and ``p25_<c>`` to ``p99_999_<c>``;
    all NULL when the column has no values. The mean is taken from the same
    value counts as the percentiles, so the trips are read once, by the job
    that writes the value counts.
    """
    probs = [p for p, _ in PROFILE_PROBABILITIES]
    counts = materialize(value_counts(trips, column), "value-counts")
    stats = _count_stats(counts, _range_count(counts, ranges))
    pct = _percentiles_from_counts(counts, stats, probs)
    mean = stats["total"] / stats["n"]

    def at(p: float):
        return F.max(F.when(F.col("probability") == F.lit(float(p)), F.col("value")))

    return pct.agg(
        F.first(mean).alias(f"avg_{column}"),
        at(0.5).alias(f"median_{column}"),
        *[at(p).alias(f"{suffix}_{column}") for p, suffix in PROFILE_PROBABILITIES],
    )


def distance_percentiles(trips: DataFrame) -> DataFrame:
    """Mean, median and exact tail percentiles of trip distance."""
    return percentile_profile(trips, "trip_distance")


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Mean, median and exact tail percentiles of fare amount."""
    return percentile_profile(trips, "fare_amount")


def approx_percentiles(
    trips: DataFrame,
    columns: Sequence[str] = ("trip_distance", "fare_amount"),
    probabilities: Sequence[float] = tuple(p for p, _ in PROFILE_PROBABILITIES),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """One row per probability with an approximate percentile of each column.

    Each value is one of the column's values whose rank is within n /
    ``accuracy`` of the exact rank. The sketches are merged map-side, so the
    cost is one pass with bounded memory however long the history. A column
    without values has NULL percentiles.
    """
    probs = [float(p) for p in probabilities]
    sketches = trips.agg(
        *[
            F.coalesce(F.percentile_approx(c, probs, accuracy), F.array_repeat(F.lit(None), len(probs))).alias(f"q_{i}")
            for i, c in enumerate(columns)
        ]
    )
    rows = F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("probability"),
        *[F.col(f"q_{i}").alias(c) for i, c in enumerate(columns)],
    )
    exploded = sketches.select(F.explode(rows).alias("r"))
    return exploded.select(
        F.col("r.probability").alias("probability"), *[F.col(f"r.{c}").alias(c) for c in columns]
    )


def monthly_trip_volume(conformed: DataFrame) -> DataFrame:
    """Conformed trips per pickup year, month and feed, in calendar order.

    These are the partitions of the conformed layer, so the report shows how
    the layer's folders are filled and exposes months that are missing or
    unusually small before they reach the fact.
    """
    return (
        conformed.groupBy("year", "month", "taxi_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.asc_nulls_last("taxi_type"))
    )


def repeat_histogram(feeds: dict[str, DataFrame]) -> DataFrame:
    """How often raw records repeat: per feed and number of copies, the distinct records.

    ``copies`` is how many times a record occurs in its feed (1 for records
    delivered once); ``records`` counts the distinct records with that many
    copies and ``rows`` the raw rows they account for. Counting copies is the
    same full-row aggregate as deduplication, with partial counts merged
    map-side, so a record repeated millions of times stays cheap.
    """
    parts = []
    for name, raw in feeds.items():
        copies = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.groupBy("copies").agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(name).alias("feed"),
                "copies",
                "records",
                (F.col("copies") * F.col("records")).alias("rows"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conformed_quality_summary(
    yellow_raw: DataFrame, green_raw: DataFrame, conformed: DataFrame, zones: DataFrame
) -> DataFrame:
    """One row of data-quality counts over the raw feeds and the conformed trips."""
    raw_rows = yellow_raw.agg(F.count(F.lit(1))).scalar() + green_raw.agg(F.count(F.lit(1))).scalar()
    zone_ids = zones.select(F.col("locationid").alias("__zone_id")).distinct()
    c = conformed.join(zone_ids, conformed["pulocationid"] == zone_ids["__zone_id"], "left")
    d, fare, p, dur = (F.col(x) for x in ("trip_distance", "fare_amount", "passenger_count", "trip_duration"))
    summary = c.agg(
        F.count(F.lit(1)).alias("conformed_rows"),
        F.count_if(F.col("year") <= 2009).alias("stray_year_rows"),
        F.count_if(d == 0).alias("zero_distance"),
        F.count_if(d.isNull()).alias("null_distance"),
        F.count_if(d > 60).alias("long_trips"),
        F.count_if(fare > 300).alias("high_fares"),
        F.count_if(p == 0).alias("zero_passengers"),
        F.count_if(p.isNull()).alias("null_passengers"),
        F.count_if(dur == 0).alias("zero_duration"),
        F.count_if(dur < 0).alias("negative_duration"),
        F.count_if(F.col("__zone_id").isNull()).alias("unknown_pickup_zone"),
    )
    return summary.select(
        raw_rows.cast("bigint").alias("raw_rows"),
        "conformed_rows",
        (raw_rows - F.col("conformed_rows")).cast("bigint").alias("repeats_removed"),
        "stray_year_rows",
        "zero_distance",
        "null_distance",
        "long_trips",
        "high_fares",
        "zero_passengers",
        "null_passengers",
        "zero_duration",
        "negative_duration",
        "unknown_pickup_zone",
    )


# --- DuckDB statements of the same results ----------------------------------

COUNT_ZERO_DISTANCE_SQL = (
    "SELECT count(*) FILTER (WHERE trip_distance = 0) AS zero_distance_trips FROM conformed_trips"
)
COUNT_LONG_TRIPS_SQL = "SELECT count(*) FILTER (WHERE trip_distance > 60) AS long_trips FROM conformed_trips"
COUNT_HIGH_FARES_SQL = "SELECT count(*) FILTER (WHERE fare_amount > 300) AS high_fares FROM conformed_trips"
PASSENGER_HISTOGRAM_SQL = """
SELECT passenger_count AS pass_cnt, count(*) AS total_records
FROM conformed_trips GROUP BY passenger_count ORDER BY pass_cnt ASC NULLS LAST
"""
TRIPS_BY_YEAR_SQL = """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, count(*) AS totals_by_year
FROM conformed_trips GROUP BY 1
"""
DISCRETE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, CAST({c} AS VARCHAR) AS value, count(*) AS frequency "
    f"FROM conformed_trips GROUP BY 2"
    for c in DISCRETE_COLUMNS
)
CONTINUOUS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, avg({c}) AS avg, stddev_samp({c}) AS standard_deviation FROM conformed_trips"
    for c in CONTINUOUS_COLUMNS
)


def _percentile_profile_sql(c: str) -> str:
    probs = ", ".join(str(p) for p, _ in PROFILE_PROBABILITIES)
    names = ", ".join(f"q[{i + 1}] AS {suffix}_{c}" for i, (_, suffix) in enumerate(PROFILE_PROBABILITIES))
    return f"""
SELECT avg_{c}, q[2] AS median_{c}, {names}
FROM (SELECT avg({c}) AS avg_{c}, quantile_cont({c}, [{probs}]) AS q FROM conformed_trips)
"""


DISTANCE_PERCENTILES_SQL = _percentile_profile_sql("trip_distance")
FARE_PERCENTILES_SQL = _percentile_profile_sql("fare_amount")

MONTHLY_TRIP_VOLUME_SQL = """
SELECT year, month, taxi_type, count(*) AS trips FROM conformed_trips
GROUP BY year, month, taxi_type ORDER BY year, month, taxi_type
"""
REPEAT_HISTOGRAM_SQL = """
SELECT feed, copies, count(*) AS records, copies * count(*) AS rows
FROM (SELECT 'yellow' AS feed, count(*) AS copies FROM yellow_tripdata y GROUP BY y
      UNION ALL
      SELECT 'green' AS feed, count(*) AS copies FROM green_tripdata g GROUP BY g)
GROUP BY feed, copies
"""

CONFORMED_QUALITY_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM yellow_tripdata) + (SELECT count(*) FROM green_tripdata) AS raw_rows,
       count(*) AS conformed_rows,
       (SELECT count(*) FROM yellow_tripdata) + (SELECT count(*) FROM green_tripdata) - count(*)
           AS repeats_removed,
       count(*) FILTER (WHERE year <= 2009) AS stray_year_rows,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance,
       count(*) FILTER (WHERE trip_distance > 60) AS long_trips,
       count(*) FILTER (WHERE fare_amount > 300) AS high_fares,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (WHERE trip_duration = 0) AS zero_duration,
       count(*) FILTER (WHERE trip_duration < 0) AS negative_duration,
       count(*) FILTER (WHERE pulocationid NOT IN (SELECT locationid FROM dim_zone_lookup)) AS unknown_pickup_zone
FROM conformed_trips
"""
