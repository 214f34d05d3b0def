"""Fastest paths against Floyd-Warshall, waits against looking through every pickup."""

import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import types as T

from fleetlake.operators.routes import fastest_paths, next_fare_wait

TRIP = "pulocationid int, dolocationid int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_duration double"


@pytest.mark.parametrize("seed,places,count", [(1, 12, 40), (2, 25, 60), (3, 9, 9), (4, 14, 150)])
def test_fastest_paths_equal_floyd_warshall(spark, seed, places, count):
    rng = random.Random(seed)
    # Loops, one-way routes, places that can't be reached, and a chain that takes many rounds.
    routes = {(rng.randrange(places), rng.randrange(places)): rng.randrange(1, 400) / 4 for _ in range(count)}
    routes |= {(i, i + 1): 0.25 for i in range(100, 118)}
    least = dict(routes)
    everywhere = sorted({p for route in routes for p in route})
    for k, i, j in itertools.product(everywhere, repeat=3):
        least[i, j] = min(least.get((i, j), math.inf), least.get((i, k), math.inf) + least.get((k, j), math.inf))
    expected = {pair: minutes for pair, minutes in least.items() if minutes < math.inf and pair[0] != pair[1]}
    found = fastest_paths(spark.createDataFrame([(*pair, m) for pair, m in routes.items()], "origin int, destination int, minutes double")).collect()
    assert {(r.origin, r.destination): r.total_minutes for r in found} == expected
    for r in found:
        assert r.direct_minutes == routes.get((r.origin, r.destination))
        assert (r.path[0], r.path[-1]) == (r.origin, r.destination)
        assert sum(routes[step] for step in itertools.pairwise(r.path)) == r.total_minutes


def test_no_routes_have_no_paths(spark):
    assert fastest_paths(spark.createDataFrame([(1, 1, 2.0)], "origin int, destination int, minutes double")).count() == 0


def test_waits_equal_a_search_of_all_pickups(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 3, 9, 22)
    trips = []
    for _ in range(500):
        pickup = start + dt.timedelta(seconds=rng.randrange(0, 200_000, 300))
        minutes = rng.choice([-5, 0, 5, 10, 61, 3000])
        trips.append((rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 2, 3, 4]), pickup, pickup + dt.timedelta(minutes=minutes), float(minutes)))
    trips += [trips[0]] * 3
    waits: dict = {}
    for _, zone, _, dropoff, minutes in trips:
        if minutes > 0:
            after = [p for z, _, p, _, _ in trips if z == zone and p >= dropoff]
            waits.setdefault((zone, dropoff.hour), []).append((min(after) - dropoff).total_seconds() / 60 if after else None)
    expected = {
        key: (len(all_), all_.count(None), statistics.median(known) if (known := [w for w in all_ if w is not None]) else None) for key, all_ in waits.items()
    }
    found = next_fare_wait(spark.createDataFrame(trips, TRIP))
    assert [f.dataType for f in found.schema.fields] == [T.IntegerType(), T.IntegerType(), T.LongType(), T.LongType(), T.DoubleType()]
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == expected
    assert any(median is None for *_, median in expected.values())
