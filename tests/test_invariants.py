"""Laws that hold on the real test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlake.operators import profile
from fleetlake.operators.conform import conform_trip_feeds, dedup_trips
from fleetlake.plans import jobs
from fleetlake.sources import sinks
from fleetlake.sources.tables import TripTables


def test_dedup_is_idempotent(spark, sf_small):
    y = TripTables(spark, sf_small).yellow()
    once = dedup_trips(y)
    assert dedup_trips(once).count() == once.count() < y.count()


def test_discrete_frequencies_sum_to_row_count(spark, sf_small):
    conformed = jobs.conformed_from_raw(spark, sf_small)
    n = conformed.count()
    sums = profile.discrete_profile(conformed).groupBy("col_name").agg(F.sum("frequency").alias("s"))
    assert {r["s"] for r in sums.collect()} == {n}
    assert sums.count() == len(profile.DISCRETE_COLUMNS)


def test_decode_keeps_row_count(spark, sf_small):
    fact = jobs.fact_from_raw(spark, sf_small)
    assert jobs.decode_trip_codes(spark, sf_small).count() == fact.count()


def test_histogram_and_years_sum_to_row_count(spark, sf_small):
    conformed = jobs.conformed_from_raw(spark, sf_small)
    n = conformed.count()
    assert profile.passenger_histogram(conformed).agg(F.sum("total_records")).first()[0] == n
    assert profile.trips_by_year(conformed).agg(F.sum("totals_by_year")).first()[0] == n


def test_quality_summary_is_consistent(spark, sf_small):
    row = jobs.conformed_quality_summary(spark, sf_small).first()
    t = TripTables(spark, sf_small)
    assert row["raw_rows"] == t.yellow().count() + t.green().count()
    assert row["conformed_rows"] == conform_trip_feeds(t.yellow(), t.green()).count()
    assert row["repeats_removed"] == row["raw_rows"] - row["conformed_rows"] > 0


def test_repeat_histogram_accounts_for_every_raw_row(spark, sf_small):
    t = TripTables(spark, sf_small)
    hist = jobs.repeat_histogram(spark, sf_small)
    by_feed = {r[0]: r[1] for r in hist.groupBy("feed").agg(F.sum("rows")).collect()}
    assert by_feed == {"yellow": t.yellow().count(), "green": t.green().count()}


def test_sinks_round_trip(spark, sf_small, scratch):
    crashes = TripTables(spark, sf_small).crashes()
    sinks.write_flat(crashes, f"{scratch}/flat")
    assert sorted(spark.read.parquet(f"{scratch}/flat").collect()) == sorted(crashes.collect())
    sinks.write_flat(crashes.limit(3), f"{scratch}/flat")
    assert spark.read.parquet(f"{scratch}/flat").count() == 3
    sinks.write_partitioned(crashes, f"{scratch}/parts", ["borough"])
    back = spark.read.parquet(f"{scratch}/parts")
    assert back.count() == crashes.count()
    assert os.path.isdir(f"{scratch}/parts/borough=BRONX")
    sinks.replace_partitions(crashes.where("borough = 'BRONX'").limit(1), f"{scratch}/parts", ["borough"])
    back = spark.read.parquet(f"{scratch}/parts")
    assert back.where("borough = 'BRONX'").count() == 1
    assert back.where("borough = 'QUEENS'").count() == crashes.where("borough = 'QUEENS'").count()


def test_command_line_lists_every_job_and_writes_output(spark, sf_small, scratch):
    from fleetlake.__main__ import available_jobs, main

    names = available_jobs()
    assert {"airport_pickups", "clean_trips", "stream_collision_counts", "conformed_from_raw"} <= set(names)
    main(["count_collisions", sf_small, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").first()["collisions"] > 0


def test_session_settings_are_restored(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    with sinks.session_settings(spark, {key: "2"}):
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) == before


def test_write_split_makes_one_folder_per_value(spark, scratch):
    df = spark.range(50).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'a' ELSE 'b' END AS kind")
    sinks.write_split(df, f"{scratch}/split", "kind", 2)
    assert spark.read.parquet(f"{scratch}/split/kind=a").count() == 17
    assert spark.read.parquet(f"{scratch}/split/kind=b").count() == 33
