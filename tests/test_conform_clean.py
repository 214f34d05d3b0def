"""Conforming and cleaning on hand-written edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.clean import clean_trips, possible_fraud, split_trips
from fleetlake.operators.conform import conform_green, conform_trip_feeds, conform_yellow
from fleetlake.schemas import TRIP_COLUMN_NAMES, TRIP_SCHEMA
from fleetlake.plans import jobs
from fleetlake.sources.feeds import MissingFeedColumns, check_feed_schemas, read_feed, YELLOW
from tests.rows import green_df, green_row, yellow_df, yellow_row


def test_conformed_layout_and_defaults(spark):
    y = conform_yellow(yellow_df(spark, [yellow_row()]))
    g = conform_green(green_df(spark, [green_row()]))
    want = [(f.name, f.dataType) for f in TRIP_SCHEMA.fields]
    assert [(f.name, f.dataType) for f in y.schema.fields] == want
    assert [(f.name, f.dataType) for f in g.schema.fields] == want
    yr, gr = y.first(), g.first()
    assert (yr["taxi_type"], yr["ehail_fee"], yr["trip_type"]) == ("yellow", 0.0, -1.0)
    assert (gr["taxi_type"], gr["airport_fee"], gr["ehail_fee"], gr["trip_type"]) == ("green", 0.0, None, 1.0)
    assert yr["hour"] == "08" and yr["time"] == "08:00:00" and yr["timeofday"] == "Morning"
    assert (yr["year"], yr["month"], yr["day_of_month"], yr["day_of_week"]) == (2024, 1, 10, "Wed")
    assert yr["trip_duration"] == 10.0 and yr["average_speed"] == 12.0


def test_dedup_within_feed_with_nulls_but_not_across_feeds(spark):
    twin = yellow_row(passengers=None, fare=None)
    y = yellow_df(spark, [twin, twin, yellow_row(distance=3.0)])
    g = green_df(spark, [green_row(), green_row()])
    out = conform_trip_feeds(y, g)
    assert out.count() == 3
    assert out.where(F.col("taxi_type") == "green").count() == 1


def test_same_trip_in_both_feeds_stays_twice(spark):
    y = yellow_df(spark, [yellow_row(pu=74, do=75, vendor=2)])
    g = green_df(spark, [green_row(pu=74, do=75, vendor=2)])
    assert conform_trip_feeds(y, g).count() == 2


def test_missing_required_column_fails(spark):
    y = yellow_df(spark, [yellow_row()]).drop("Airport_fee")
    with pytest.raises(MissingFeedColumns):
        conform_yellow(y)


def test_column_names_match_ignoring_case(spark):
    y = yellow_df(spark, [yellow_row()]).withColumnRenamed("VendorID", "vendorid")
    assert conform_yellow(y).first()["vendorid"] == 1


def test_check_feed_schemas_statuses(spark):
    y = yellow_df(spark, [yellow_row()]).drop("Airport_fee")
    g = green_df(spark, [green_row()])
    rows = {(r.feed, r.column_name): r for r in check_feed_schemas(spark, {"yellow": y, "green": g}).collect()}
    assert rows[("yellow", "Airport_fee")].status == "missing" and rows[("yellow", "Airport_fee")].raw_type is None
    assert rows[("yellow", "payment_type")].status == "cast"
    assert rows[("yellow", "payment_type")].raw_type == "bigint"
    assert rows[("green", "payment_type")].status == "ok"
    assert rows[("yellow", "tpep_pickup_datetime")].target_type == "timestamp_ntz"
    assert len([k for k in rows if k[0] == "green"]) == 20


def test_read_feed_with_mixed_physical_types(spark, scratch):
    a = yellow_df(spark, [yellow_row()])
    b = yellow_df(spark, [yellow_row(distance=4.0)]).withColumn("payment_type", F.col("payment_type").cast("double"))
    a.write.parquet(f"{scratch}/a")
    b.write.parquet(f"{scratch}/b")
    both = read_feed(spark, YELLOW, f"{scratch}/a", f"{scratch}/b")
    assert dict(both.dtypes)["payment_type"] == "double"
    assert conform_yellow(both).count() == 2


def test_job_reads_months_that_differ_in_type(spark, scratch):
    """Records delivered again in a file with other column types count once."""
    first, again, new = yellow_row(), yellow_row(), yellow_row(distance=4.0)
    path = f"{scratch}/my trips/yellow_tripdata.parquet"
    whole = {c: F.col(c).cast("bigint") for c in ("passenger_count", "payment_type")}
    broken = {c: F.col(c).cast("double") for c in ("passenger_count", "payment_type")}
    for rows, types in (([first], whole), ([again, new], broken), ([first], whole)):
        yellow_df(spark, rows).withColumns(types).coalesce(1).write.mode("append").parquet(path)
    green_df(spark, []).write.parquet(f"{scratch}/my trips/green_tripdata.parquet")
    conformed = jobs.conform_trip_feeds(spark, f"{scratch}/my trips")
    assert sorted(r.trip_distance for r in conformed.collect()) == sorted([conform_yellow(yellow_df(spark, [first])).first().trip_distance, 4.0])


def _fact_and_outliers(spark, rows):
    conformed = conform_trip_feeds(yellow_df(spark, rows), green_df(spark, []))
    fact, outliers = split_trips(conformed)
    return fact.collect(), outliers.collect()


def test_year_filter(spark):
    fact, out = _fact_and_outliers(
        spark,
        [yellow_row(pickup="2009-06-01 10:00:00", fare=500.0), yellow_row(pickup="2010-01-01 10:00:00")],
    )
    assert len(fact) == 1 and fact[0]["year"] == 2010
    assert out == []


@pytest.mark.parametrize(
    "distance,fare,in_fact,in_outliers",
    [
        (60.0, 10.0, False, True),
        (5.0, 150.0, True, False),
        (5.0, 150.01, True, True),
        (None, 10.0, False, False),
        (None, 200.0, False, True),
        (-3.0, 10.0, True, False),
        (59.99, None, True, False),
    ],
)
def test_fact_and_outlier_membership(spark, distance, fare, in_fact, in_outliers):
    fact, out = _fact_and_outliers(spark, [yellow_row(distance=distance, fare=fare)])
    assert (len(fact) == 1, len(out) == 1) == (in_fact, in_outliers)


def test_distance_imputation_and_speed_kept(spark):
    rows = [yellow_row(distance=d, pu=100 + i) for i, d in enumerate([0.0, 2.0, 4.0, 70.0])]
    fact, _ = _fact_and_outliers(spark, rows)
    by_pu = {r["pulocationid"]: r for r in fact}
    assert by_pu[100]["trip_distance"] == 3.0
    assert by_pu[100]["average_speed"] == 0.0
    assert 103 not in by_pu


def test_zero_distance_outlier_keeps_zero(spark):
    fact, out = _fact_and_outliers(spark, [yellow_row(distance=0.0, fare=200.0), yellow_row(distance=2.0, pu=101)])
    assert [r["trip_distance"] for r in out] == [0.0]
    assert sorted(r["trip_distance"] for r in fact) == [2.0, 2.0]


def test_all_zero_distances_become_null(spark):
    fact, _ = _fact_and_outliers(spark, [yellow_row(distance=0.0), yellow_row(distance=0.0, pu=101)])
    assert [r["trip_distance"] for r in fact] == [None, None]


def test_passenger_imputation(spark):
    rows = [yellow_row(passengers=p, pu=100 + i) for i, p in enumerate([0.0, None, 3.0])]
    fact, _ = _fact_and_outliers(spark, rows)
    assert sorted(r["passenger_count"] for r in fact) == [1.0, 1.0, 3.0]


def test_repeated_conformed_rows_stay_repeated(spark):
    conformed = conform_trip_feeds(yellow_df(spark, [yellow_row()]), green_df(spark, []))
    doubled = conformed.unionByName(conformed)
    assert clean_trips(doubled).count() == 2
    assert possible_fraud(doubled.withColumn("fare_amount", F.lit(400.0))).count() == 2
    assert clean_trips(doubled).columns == TRIP_COLUMN_NAMES


def test_stepwise_conform_equals_single_projection(spark, sf_small):
    from fleetlake.operators.conform import conform_feed, conform_feed_stepwise
    from fleetlake.sources.feeds import GREEN
    from fleetlake.sources.tables import TripTables

    t = TripTables(spark, sf_small)
    for raw, spec in ((t.yellow(), YELLOW), (t.green(), GREEN)):
        a = conform_feed(raw, spec)
        b = conform_feed_stepwise(raw, spec)
        assert a.dtypes == b.dtypes
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
