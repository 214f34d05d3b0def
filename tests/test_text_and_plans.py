"""Text that survives the price export, exact means of large values, and filters that reach the scan."""

import os

import pytest

from fleetlake.operators import profile, reports
from fleetlake.plans import jobs
from fleetlake.plans.pricing_export import read_price_csv
from fleetlake.sources.sinks import write_csv


def test_export_keeps_text_as_given(spark, scratch):
    names = [" BRONX ", "", None, 'A "b", c', "BRONX"]  # made up for the test
    write_csv(spark.createDataFrame([(n, 1, 2, 3.5) for n in names], "b string, h int, c long, p double"), f"{scratch}/csv", ["B", "H", "C", "P"])
    assert sorted(r.borough or "none" for r in read_price_csv(spark, f"{scratch}/csv").collect() if r.borough != "") == sorted([" BRONX ", "none", 'A "b", c', "BRONX"])
    assert read_price_csv(spark, f"{scratch}/csv").where("borough = ''").count() == 1


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_means_of_large_values(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert spark.createDataFrame([(2e10,), (1.0,)], "v double").agg(reports.rounded_mean("v", 1)).first()[0] == 10000000000.5
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_percentiles_without_values(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 3.0)], "trip_distance double, fare_amount double")
    found = profile.approx_percentiles(rows, probabilities=[0.0, 1.0]).collect()
    assert [tuple(r) for r in found] == [(0.0, None, 1.0), (1.0, None, 3.0)]


def test_outlier_filters_reach_the_scan(spark, sf_small):
    plan = jobs.fraud_by_date(spark, os.path.abspath(sf_small))._jdf.queryExecution().toString()
    assert "Or(GreaterThan(fare_amount" in plan
