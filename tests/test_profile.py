"""Profiles: exact percentiles against a brute-force sort, approximate rank bounds, laws."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from fleetlake.operators import profile


def _brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = p * (len(xs) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_small_percentiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "trip_distance double")
    row = profile.distance_percentiles(df).first()
    assert row["p25_trip_distance"] == 1.75
    assert row["median_trip_distance"] == 3.0 == row["p50_trip_distance"]
    assert row["avg_trip_distance"] == 4.25


def test_exact_percentiles_match_sorting(spark):
    rng = random.Random(7)
    # A third of the rows share one value, the rest are spread with repeats and a long tail.
    values = [0.0] * 3000 + [round(rng.expovariate(0.4), 2) for _ in range(5000)]
    values += [round(rng.uniform(60, 200000), 2) for _ in range(40)] + [None] * 50 + [-5.0, -0.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.333, 0.5, 0.75, 0.8, 0.95, 0.99, 0.995, 0.999, 0.9999, 0.99999, 1.0]
    got = {r["probability"]: r["value"] for r in profile.exact_percentiles(df, "x", probs, ranges=16).collect()}
    for p in probs:
        assert math.isclose(got[p], _brute(values, p), rel_tol=1e-12, abs_tol=1e-12), p


def test_exact_percentiles_single_and_empty(spark):
    one = spark.createDataFrame([(5.0,)], "x double")
    assert {r["value"] for r in profile.exact_percentiles(one, "x", [0.1, 0.9]).collect()} == {5.0}
    empty = spark.createDataFrame([(None,)], "x double")
    assert profile.exact_percentiles(empty, "x", [0.5]).count() == 0
    row = profile.percentile_profile(empty.withColumnRenamed("x", "fare_amount"), "fare_amount").first()
    assert all(v is None for v in row)


def test_approx_percentiles_rank_bounds(spark):
    rng = random.Random(3)
    values = [round(rng.lognormvariate(1, 1), 2) for _ in range(20000)] + [0.0] * 5000
    df = spark.createDataFrame([(v, v * 3) for v in values], "trip_distance double, fare_amount double")
    xs = sorted(values)
    n = len(xs)
    for r in profile.approx_percentiles(df).collect():
        p, v = r["probability"], r["trip_distance"]
        below = sum(1 for x in xs if x < v)
        at_most = sum(1 for x in xs if x <= v)
        assert v in set(xs)
        assert below <= (p + 0.0001) * n and at_most >= (p - 0.0001) * n, (p, v)


def test_discrete_profile_values_and_law(spark):
    df = spark.createDataFrame(
        [(1.0, 237, "N"), (None, 237, None), (99.0, 5, "Y")], "ratecodeid double, pulocationid int, flag string"
    )
    out = profile.discrete_profile(df, ["ratecodeid", "pulocationid", "flag"])
    got = {(r[0], r[1]): r[2] for r in out.collect()}
    assert got[("ratecodeid", "1.0")] == 1 and got[("ratecodeid", "99.0")] == 1 and got[("ratecodeid", None)] == 1
    assert got[("pulocationid", "237")] == 2
    sums = {r[0]: r[1] for r in out.groupBy("col_name").agg(F.sum("frequency")).collect()}
    assert set(sums.values()) == {3}


def test_continuous_profile_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, 2.0)], "a double, b double")
    got = {r[0]: (r[1], r[2]) for r in profile.continuous_profile(df, ["a", "b"]).collect()}
    assert got["a"] == (2.0, math.sqrt(2.0))
    assert got["b"] == (2.0, None)


def test_passenger_histogram_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2.0,), (0.0,), (2.0,)], "passenger_count double")
    rows = [tuple(r) for r in profile.passenger_histogram(df).collect()]
    assert rows == [(0.0, 1), (2.0, 2), (None, 1)]
