"""Building the conformed layer: how records are dealt to tasks, and that none is lost or left twice."""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.conform import conform_trip_feeds, dedup_trips
from fleetlake.plans import etl
from fleetlake.sources import sinks
from fleetlake.sources.feeds import YELLOW
from tests.rows import green_df, green_row, yellow_df, yellow_row


@pytest.fixture
def yellow(spark):
    rows = [yellow_row(f"2024-0{month}-{day} 08:00:00", passengers=None) for month in (1, 2, 3) for day in range(10, 28)]
    return yellow_df(spark, rows + [yellow_row("2002-12-31 23:00:00")] + [yellow_row("2024-02-05 09:00:00")] * 60)


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("rows_per_task", [5, 40, 1000])
def test_dealt_records_are_deduplicated_without_another_shuffle(yellow, rows_per_task):
    dealt = etl.deal_by_month(yellow, YELLOW, rows_per_task)
    kept = dedup_trips(dealt)
    if rows_per_task == 1000:
        assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows_of(kept.drop(etl.PLACE)) == rows_of(yellow.dropDuplicates())
    most = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most <= {5: 18, 40: 40, 1000: 116}[rows_per_task]


def test_layer_holds_each_record_once_in_order_of_pickup(spark, scratch, yellow):
    green = green_df(spark, [green_row(), green_row(), green_row("2024-03-01 00:00:00")])
    etl.build_conformed_layer(yellow, green, scratch)
    assert rows_of(etl.read_conformed(spark, scratch)) == rows_of(conform_trip_feeds(yellow, green))
    month = [r[0] for r in spark.read.parquet(f"{scratch}/year=2024/month=2/taxi_type=yellow").select("pickup_datetime").collect()]
    assert month == sorted(month) and len(month) == 19
    etl.build_conformed_layer(yellow.limit(0), green.limit(0), scratch + "/none")


def test_layer_build_sorts_once_and_groups_nothing(yellow):
    kept = dedup_trips(etl.deal_by_month(yellow, YELLOW), order="tpep_pickup_datetime")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort [") == 1 and "HashAggregate" not in plan
    assert rows_of(kept.drop(etl.PLACE)) == rows_of(yellow.dropDuplicates())


def test_sorted_deduplication_treats_odd_values_as_grouping_does(spark):
    schema = "day timestamp_ntz, `a.b` double, small float, price decimal(5,2), text string"
    rows = [(None, x, y, None, text) for x in (0.0, -0.0, float("nan"), None, 1.5) for y in (-0.0, 0.0, None) for text in (None, "", "a")]
    odd = spark.createDataFrame(rows * 2, schema)
    kept = dedup_trips(odd, order="day")
    assert kept.schema.simpleString() == odd.schema.simpleString()
    assert rows_of(kept) == rows_of(odd.dropDuplicates()) and kept.count() == 24


def test_layer_of_more_months_than_a_task_keeps_open(spark, scratch):
    rows = [yellow_row(f"{year}-{month:02}-{day} 08:00:00") for day in (20, 11, 15) for year in (2021, 2022, 2023) for month in range(1, 13)]
    yellow, green = yellow_df(spark, rows * 2), green_df(spark, [green_row()])
    etl.build_conformed_layer(yellow, green, scratch)
    assert rows_of(etl.read_conformed(spark, scratch)) == rows_of(conform_trip_feeds(yellow, green))
    for month in (1, 12):
        days = [r[0].day for r in spark.read.parquet(f"{scratch}/year=2023/month={month}/taxi_type=yellow").select("pickup_datetime").collect()]
        assert days == [11, 15, 20]


def test_split_write_may_open_a_file_for_each_value_without_sorting(spark, scratch, monkeypatch):
    allowed, settings = [], sinks.session_settings
    monkeypatch.setattr(sinks, "session_settings", lambda session, wanted: allowed.extend(wanted.values()) or settings(session, wanted))
    rows = spark.range(90).select("id", F.when(F.col("id") % 3 == 0, "outlier").otherwise("fact").alias("kind"))
    sinks.write_split(rows.coalesce(1), scratch, "kind", 2)
    assert int(allowed[0]) > 2  # Spark sorts the rest as soon as so many files are open
    assert rows_of(spark.read.parquet(scratch).select("id", "kind")) == rows_of(rows)
