"""Reports, dashboards and pricing on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.operators import dashboards, pricing, reports
from fleetlake.operators.clean import clean_trips
from fleetlake.operators.conform import conform_trip_feeds
from fleetlake.operators.joins import decode_trip_codes
from tests.rows import green_df, green_row, yellow_df, yellow_row, zones_df


def _fact(spark, yellow_rows, green_rows=()):
    return clean_trips(conform_trip_feeds(yellow_df(spark, yellow_rows), green_df(spark, list(green_rows))))


def test_ride_count_and_legacy_vendor_sum(spark):
    fact = _fact(spark, [yellow_row(vendor=1, pu=100), yellow_row(vendor=2, pu=100, distance=3.0),
                         yellow_row(vendor=2, pu=100, distance=4.0)])
    zones = zones_df(spark)
    assert reports.borough_trip_stats(fact, zones).first()["avg_ride_count"] == 3
    assert reports.borough_trip_stats(fact, zones, legacy=True).first()["avg_ride_count"] == 5
    assert reports.rides_by_hour_borough(fact, zones).first()["ride_count"] == 3
    assert reports.rides_by_hour_borough(fact, zones, legacy=True).first()["ride_count"] == 5


def test_borough_stats_round_and_order(spark):
    fact = _fact(spark, [yellow_row(pu=100, passengers=1.0), yellow_row(pu=100, passengers=2.0, distance=3.0),
                         yellow_row(pu=200, distance=2.5)])
    rows = reports.borough_trip_stats(fact, zones_df(spark)).collect()
    assert [r["borough"] for r in rows] == ["Bronx", "Manhattan"]
    assert rows[1]["avg_passenger_count"] == 1.5 and rows[1]["avg_trip_distance"] == 2.5


def test_city_boroughs_only_in_views(spark):
    fact = _fact(spark, [yellow_row(pu=1), yellow_row(pu=264), yellow_row(pu=265), yellow_row(pu=266)])
    assert reports.borough_trip_stats(fact, zones_df(spark)).count() == 0
    got = {r["borough"] for r in reports.distance_by_borough(fact, zones_df(spark)).collect()}
    assert got == {"EWR", "Unknown", "N/A"}


def test_repeated_zone_names_merge(spark):
    fact = _fact(spark, [yellow_row(pu=56), yellow_row(pu=57)])
    rows = reports.pickups_by_zone(fact, zones_df(spark)).collect()
    assert [(r["zone"], r["num_of_pickups"]) for r in rows] == [("Corona", 2)]


def test_airport_pickups_exclude_airport_origins(spark):
    fact = _fact(spark, [yellow_row(pu=132, do=138), yellow_row(pu=100, do=132), yellow_row(pu=100, do=132,
                         distance=3.0), yellow_row(pu=200, do=1), yellow_row(pu=100, do=200)])
    rows = reports.airport_pickups(fact, zones_df(spark)).collect()
    assert [(r["pickup_zone"], r["dolocationid"], r["num_of_pickups"], r["airport_dropoff"]) for r in rows] == [
        ("Garment District", 132, 2, "JFK Airport (JFK)"),
        ("Riverdale", 1, 1, "Newark Airport (EWR)"),
    ]


def test_decode_keeps_unmatched_codes(spark):
    fact = _fact(spark, [yellow_row(ratecode=99.0, payment=0, vendor=6)], [green_row(trip_type=None)])
    vendors = spark.createDataFrame([(1, "Creative"), (2, "Curb")], "id int, vendor string")
    rates = spark.createDataFrame([(1, "Standard")], "id int, ratecode string")
    pays = spark.createDataFrame([(1, "Credit card")], "id int, payment_type string")
    trips = spark.createDataFrame([(1, "Street-hail"), (2, "Dispatch")], "id int, trip_type string")
    flags = spark.createDataFrame([("N", "not stored"), ("Y", "stored")], "y_n string, s string")
    out = decode_trip_codes(fact, vendors, rates, pays, trips, flags)
    rows = {r["taxi_type"]: r for r in out.collect()}
    assert out.count() == 2
    y, g = rows["yellow"], rows["green"]
    assert (y["vendor"], y["ratecode"], y["payment_type_label"], y["trip_type_label"]) == (None, None, None, None)
    assert y["store_and_fwd_label"] == "not stored"
    assert (g["vendor"], g["ratecode"], g["payment_type_label"], g["trip_type_label"]) == ("Curb", "Standard",
                                                                                          "Credit card", None)


def test_route_peak_hour_earlier_hour_wins_ties(spark):
    rows = [yellow_row(pickup="2024-01-10 09:00:00"), yellow_row(pickup="2024-01-10 07:00:00", distance=3.0),
            yellow_row(pickup="2024-01-10 09:30:00", distance=4.0), yellow_row(pickup="2024-01-10 07:30:00",
                                                                           distance=5.0)]
    out = dashboards.route_peak_hour(_fact(spark, rows)).first()
    assert (out["peak_hour"], out["peak_hour_trips"], out["route_trips"]) == (7, 2, 4)


def test_avg_rides_skips_dates_without_rides(spark):
    rows = [yellow_row(pickup="2024-01-10 08:00:00"), yellow_row(pickup="2024-01-10 09:00:00", distance=3.0),
            yellow_row(pickup="2024-01-17 08:00:00"), yellow_row(pickup="2024-01-24 20:00:00")]
    got = {(r[0], r[1]): r[2] for r in dashboards.avg_rides_by_weekday_period(_fact(spark, rows)).collect()}
    assert got == {("Wed", "Morning"): 1.5, ("Wed", "Evening"): 1.0}


def test_shortest_routes_positive_durations_and_unknown_zones(spark):
    rows = [yellow_row(pu=100, do=266, distance=1.0), yellow_row(pu=100, do=266, distance=3.0),
            yellow_row(pu=100, do=200, dropoff="2024-01-10 08:00:00")]
    out = dashboards.shortest_routes(_fact(spark, rows), zones_df(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["pickup_zone"], r["dropoff_zone"], r["trip_count"], r["min_trip_distance"], r["avg_trip_distance"]) == (
        "Garment District", None, 2, 1.0, 2.0)


def _crashes(spark, rows):
    return spark.createDataFrame(
        rows, "collision_id bigint, crash_date date, crash_time string, borough string, zip_code bigint, "
              "latitude string, longitude string"
    )


def test_rides_vs_collisions_fill_zero(spark):
    import datetime as dt

    fact = _fact(spark, [yellow_row(pu=200, pickup="2024-01-10 08:00:00")])
    crashes = _crashes(spark, [(1, dt.date(2024, 1, 10), "8:15", "BRONX", 10451, None, None),
                               (2, dt.date(2024, 1, 11), "9:00", "QUEENS", 11101, None, None),
                               (3, dt.date(2024, 1, 11), "junk", "QUEENS", 11101, None, None)])
    got = {tuple(r[:3]): tuple(r[3:]) for r in dashboards.rides_vs_collisions(fact, zones_df(spark), crashes).collect()}
    assert got == {("BRONX", "Wed", 8): (1, 1), ("QUEENS", "Thu", 9): (0, 1)}


def test_percent_rounding_is_exact_half_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 800), (3, 800), (313, 47484), (0, 5), (5, 0)], "c bigint, t bigint")
    got = [r[0] for r in df.select(pricing.rounded_percent(F.col("c"), F.col("t"))).collect()]
    assert got == [12.5, 0.12, 0.38, 0.66, 0.0, None]


def test_collision_pricing_drops_null_keys(spark):
    import datetime as dt

    d = dt.date(2024, 1, 10)
    crashes = _crashes(spark, [(1, d, "8:15", "BRONX", 1, None, None), (1, d, "8:15", "BRONX", 1, None, None),
                               (2, d, "8:40", None, None, None, None), (3, d, "25:00", "BRONX", 1, None, None),
                               (4, d, "9:00:00", "QUEENS", 2, None, None)])
    assert pricing.count_collisions(crashes).first()[0] == 5
    prices = {(r[0], r[1]): (r[2], r[3]) for r in pricing.collision_pricing(crashes).collect()}
    assert prices == {("BRONX", 8): (2, 66.67), ("QUEENS", 9): (1, 33.33)}
    assert abs(pricing.pricing_checksum(pricing.collision_pricing(crashes)).first()[0] - 100.0) < 0.01
    assert pricing.collision_pricing(crashes, total=47484).where("borough = 'QUEENS'").first()[3] == 0.0
    assert pricing.pricing_for_borough(pricing.collision_pricing(crashes), "Bronx").count() == 0


def test_collision_shares_and_filters(spark):
    import datetime as dt

    crashes = _crashes(spark, [(1, dt.date(2024, 1, 13), "8:15", "BRONX", 10451, None, None),
                               (2, dt.date(2024, 1, 14), "8:15", None, None, None, None),
                               (3, dt.date(2024, 1, 13), "bad", "BRONX", 10452, None, None),
                               (4, dt.date(2024, 1, 13), "9:00", "QUEENS", 11101, None, None)])
    shares = {r[0]: (r[1], r[2]) for r in pricing.collisions_by_borough(crashes).collect()}
    assert shares == {"BRONX": (2, 0.5), None: (1, 0.25), "QUEENS": (1, 0.25)}
    by_zip = {r[0]: r[1] for r in pricing.collisions_by_zip(crashes, borough="BRONX", weekday="Sat").collect()}
    assert by_zip == {10451: 1, 10452: 1}
    by_hour = {r[0]: r[1] for r in pricing.collisions_by_hour(crashes, weekday="Sat").collect()}
    assert by_hour == {8: 1, None: 1, 9: 1}


def test_airport_zone_premium_median(spark):
    rows = [yellow_row(pu=74, do=132), yellow_row(pu=75, do=132), yellow_row(pu=75, do=1, distance=3.0),
            yellow_row(pu=75, do=138, distance=4.0), yellow_row(pu=100, do=132)]
    out = {r["pickup_zone"]: r for r in dashboards.airport_zone_premium(_fact(spark, rows), zones_df(spark)).collect()}
    assert out["East Harlem South"]["airport_pickups"] == 3
    assert out["East Harlem North"]["borough_median"] == 1.0
    assert out["East Harlem South"]["premium_ratio"] == 3.0


def test_percent_rounding_matches_exact_fractions(spark):
    from fractions import Fraction
    import random

    rng = random.Random(11)
    pairs = [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(400)]
    pairs += [(k, 800 * k) for k in range(1, 40)] + [(k, 8) for k in range(9)] + [(3, 2000), (1, 400000)]
    pairs = [(c, t) for c, t in pairs if c <= t]
    df = spark.createDataFrame(pairs, "c bigint, t bigint")
    got = [r[0] for r in df.select(pricing.rounded_percent(F.col("c"), F.col("t"))).collect()]
    for (c, t), g in zip(pairs, got):
        exact = Fraction(c * 100, t)
        want = round(exact, 2)  # Fraction rounding is exact, halves to even
        assert g == float(want), (c, t, g, want)


def test_rounded_mean_is_exact_half_away_from_zero(spark):
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction
    import random

    rng = random.Random(17)
    groups = {
        "half_up": [1.00, 1.01],  # mean 1.005 exactly, whose nearest double lies below 1.005
        "half_down_negative": [-1.00, -1.01],
        "one_decimal": [1.0, 2.0, 1.0, 2.0, 1.0, 2.0, 1.0, 1.0, 2.0, 1.0, 2.0, 1.0, 1.0, 2.0, 2.0, 2.0, 1.0, 2.0, 2.0, 1.0],
        "with_null": [2.5, None, 3.5],
        "all_null": [None, None],
    }
    for i in range(30):
        groups[f"random_{i}"] = [round(rng.uniform(-20, 80), 2) for _ in range(rng.randint(1, 40))]
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double")
    for digits in (1, 2):
        got = {r[0]: r[1] for r in df.groupBy("g").agg(reports.rounded_mean("x", digits)).collect()}
        for k, vs in groups.items():
            present = [Fraction(str(v)) for v in vs if v is not None]
            if not present:
                assert got[k] is None
                continue
            mean = sum(present) / len(present)
            exact = Decimal(mean.numerator) / Decimal(mean.denominator)
            want = float(exact.quantize(Decimal(10) ** -digits, rounding=ROUND_HALF_UP))
            assert got[k] == want, (k, digits, got[k], want)
