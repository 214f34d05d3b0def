"""Spark results against plain-Python versions of the same rules, on random rows."""

from __future__ import annotations

import calendar
import collections
import datetime as dt
import random

from fleetlake.operators import dashboards
from fleetlake.operators.clean import clean_trips
from fleetlake.operators.conform import conform_trip_feeds
from tests.rows import green_df, yellow_df, yellow_row


def _random_yellow_rows(rng: random.Random, n: int):
    base = dt.datetime(2023, 9, 1)
    rows = []
    for _ in range(n):
        pickup = base + dt.timedelta(seconds=rng.randint(0, 270 * 86400))
        dropoff = pickup + dt.timedelta(seconds=rng.choice([0, -120, rng.randint(30, 7200)]))
        row = yellow_row(
            pickup=pickup.isoformat(sep=" "),
            dropoff=dropoff.isoformat(sep=" "),
            vendor=rng.choice([1, 2]),
            passengers=rng.choice([None, 0.0, 1.0, 2.0]),
            distance=rng.choice([0.0, 60.0, None, round(rng.uniform(0.1, 30), 2)]),
            fare=rng.choice([None, 150.0, round(rng.uniform(3, 400), 2)]),
            pu=rng.randint(1, 12),
            do=rng.randint(1, 12),
        )
        rows.append(row)
    rows += rng.sample(rows, n // 10)  # repeated deliveries
    return rows


def _python_conformed(rows):
    out = []
    for r in dict.fromkeys(rows):  # one copy of each distinct raw row, in order
        pickup, dropoff = r[1], r[2]
        minutes = (calendar.timegm(dropoff.timetuple()) - calendar.timegm(pickup.timetuple())) / 60
        h = pickup.hour
        out.append(
            {
                "pickup": pickup,
                "pu": r[7],
                "do": r[8],
                "distance": r[4],
                "fare": r[10],
                "passengers": r[3],
                "minutes": minutes,
                "speed": None if minutes == 0 or r[4] is None else r[4] / (minutes / 60),
                "hour": f"{h:02d}",
                "time": pickup.strftime("%H:%M:%S"),
                "timeofday": "Morning" if h < 12 else ("Afternoon" if h < 18 else "Evening"),
                "day_of_week": pickup.strftime("%a"),
                "is_weekend": pickup.weekday() >= 5,
            }
        )
    return out


def test_conformed_columns_match_python(spark):
    rng = random.Random(23)
    rows = _random_yellow_rows(rng, 300)
    got = conform_trip_feeds(yellow_df(spark, rows), green_df(spark, [])).collect()
    want = _python_conformed(rows)
    assert len(got) == len(want)
    def key(d):
        return (d["pickup"], d["pu"], d["do"], str(d["distance"]), str(d["fare"]), str(d["passengers"]))

    got_d = sorted(
        (
            {
                "pickup": r["pickup_datetime"],
                "pu": r["pulocationid"],
                "do": r["dolocationid"],
                "distance": r["trip_distance"],
                "fare": r["fare_amount"],
                "passengers": r["passenger_count"],
                "minutes": r["trip_duration"],
                "speed": r["average_speed"],
                "hour": r["hour"],
                "time": r["time"],
                "timeofday": r["timeofday"],
                "day_of_week": r["day_of_week"],
                "is_weekend": r["is_weekend"],
            }
            for r in got
        ),
        key=key,
    )
    for g, w in zip(got_d, sorted(want, key=key)):
        assert g == w


def test_route_peak_hour_and_daily_means_match_python(spark):
    rng = random.Random(29)
    rows = _random_yellow_rows(rng, 400)
    fact = clean_trips(conform_trip_feeds(yellow_df(spark, rows), green_df(spark, [])))
    trips = fact.select("pulocationid", "dolocationid", "hour", "pickup_datetime", "day_of_week", "timeofday").collect()

    per_route = collections.defaultdict(collections.Counter)
    for t in trips:
        per_route[(t[0], t[1])][int(t[2])] += 1
    want = {}
    for route, counts in per_route.items():
        peak = min(counts, key=lambda h: (-counts[h], h))
        want[route] = (peak, counts[peak], sum(counts.values()))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in dashboards.route_peak_hour(fact).collect()}
    assert got == want

    daily = collections.Counter((t[3].date(), t[4], t[5]) for t in trips)
    sums = collections.defaultdict(list)
    for (_, dow, tod), n in daily.items():
        sums[(dow, tod)].append(n)
    want_avg = {k: sum(v) / len(v) for k, v in sums.items()}
    got_avg = {(r[0], r[1]): r[2] for r in dashboards.avg_rides_by_weekday_period(fact).collect()}
    assert got_avg.keys() == want_avg.keys()
    for k in want_avg:
        assert abs(got_avg[k] - want_avg[k]) < 1e-9
