from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.forecast import forecast_zone_demand, month_after
from fleetlake.plans import jobs

TRIP_SCHEMA = "pulocationid int, pickup_datetime timestamp_ntz"
FIRST_DAY, MONTH = date(2024, 1, 1), date(2024, 4, 1)


def weekly_trips(until: date) -> list[tuple[int | None, datetime]]:
    """Made-up trips: zone 1 has 6 rides at 8:00 on Mondays and 1 on other days; zone 2 has 2 at 23:59 every day."""
    trips = []
    day = datetime(2024, 1, 1)
    while day.date() < until:
        trips += [(1, day + timedelta(hours=8))] * (6 if day.weekday() == 0 else 1)
        trips += [(2, day + timedelta(hours=23, minutes=59))] * 2
        day += timedelta(days=1)
    return trips


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")], "locationid int, zone string")


def forecast(spark, zones, trips):
    rows = forecast_zone_demand(spark.createDataFrame(trips, TRIP_SCHEMA), zones, FIRST_DAY, MONTH).collect()
    assert len(rows) == 3 * 30 * 24
    return {(r.locationid, r.pickup_date, r.hour): (r.actual_rides, r.predicted_rides) for r in rows}


def test_weekly_pattern_is_foreseen(spark, zones):
    odd = [(None, datetime(2024, 2, 1)), (99, datetime(2024, 4, 2, 5)), (1, None), (1, datetime(2002, 4, 1)), (1, datetime(2026, 4, 1))]
    found = forecast(spark, zones, weekly_trips(date(2024, 5, 3)) + odd)
    for (zone, day, hour), (actual, predicted) in found.items():
        expected = {(1, 8): 6 if day.weekday() == 0 else 1, (2, 23): 2}.get((zone, hour), 0)
        assert actual == expected
        assert predicted >= 0 and abs(predicted - expected) < 0.2


def test_trips_of_the_month_and_later_change_no_prediction(spark, zones):
    before = forecast(spark, zones, weekly_trips(MONTH))
    after = forecast(spark, zones, weekly_trips(date(2024, 6, 1)) + [(3, datetime(2024, 4, 1))] * 500)
    assert all(actual == 0 for actual, _ in before.values())
    assert {k: p for k, (_, p) in before.items()} == pytest.approx({k: p for k, (_, p) in after.items()})


def test_without_trips_or_zones(spark, zones):
    assert set(forecast(spark, zones, []).values()) == {(0, 0.0)}
    trips = spark.createDataFrame(weekly_trips(MONTH), TRIP_SCHEMA)
    assert forecast_zone_demand(trips, zones.limit(0), FIRST_DAY, MONTH).isEmpty()
    with pytest.raises(ValueError, match="before the month"):
        forecast_zone_demand(trips, zones, date(2024, 3, 1), MONTH)


def test_month_after():
    assert month_after(date(2023, 12, 31)) == date(2024, 1, 1)
    assert month_after(date(2024, 2, 1)) == date(2024, 3, 1)


def test_stored_trips_are_foreseen_as_well_as_by_their_hourly_means(spark, sf_mid):
    found = jobs.forecast_zone_demand(spark, sf_mid)
    before = jobs.fact_from_raw(spark, sf_mid).where("pickup_datetime >= '2023-09-01' AND pickup_datetime < '2024-05-01'")
    means = before.groupBy(F.col("pulocationid").alias("locationid"), F.hour("pickup_datetime").alias("hour")).agg((F.count("*") / 243).alias("mean"))
    both = found.join(means, ["locationid", "hour"], "left").fillna(0, ["mean"])
    error = [F.sqrt(F.avg((F.col(c) - F.col("actual_rides")) ** 2)) for c in ("predicted_rides", "mean")]
    ours, plain = both.agg(*error).first()
    assert ours <= 1.02 * plain
