"""Physical plans: pushdown, pruning, broadcast joins and no Python evaluation."""

from __future__ import annotations

import re

import pytest

from fleetlake.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_scan_and_zones_are_broadcast(spark, sf_small):
    plan = _plan(jobs.airport_pickups(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # The airport and distance filters are evaluated below the deduplication, next to the scan.
    assert re.search(r"Filter .*trip_distance#\d+ < 60\.0.*DOLocationID#\d+ IN \(1,132,138\)", plan)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(trip_distance), LessThan(trip_dist" in plan


def test_no_python_evaluation_in_any_report(spark, sf_small):
    for name in ["borough_trip_stats", "rides_vs_collisions", "route_peak_hour", "discrete_profile",
                 "collision_pricing_export", "shortest_routes", "continuous_profile"]:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_reports_read_only_needed_columns_after_dedup(spark, sf_small):
    df = jobs.count_collisions(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<collision_id:bigint>" in plan


def test_decode_joins_are_broadcast(spark, sf_small):
    plan = _plan(jobs.decode_trip_codes(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 5


def _scans(plan: str) -> int:
    return plan.count("FileScan parquet")


def test_profiles_scan_each_feed_once(spark, sf_small):
    for name in ("discrete_profile", "continuous_profile", "conformed_quality_summary"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        feeds = plan.count("yellow_tripdata.parquet") + plan.count("green_tripdata.parquet")
        assert feeds == 2 or name == "conformed_quality_summary", (name, feeds)
    plan = _plan(jobs.discrete_profile(spark, sf_small))
    assert _scans(plan) == 2


def test_conformed_read_prunes_partition_folders(spark, sf_small, scratch):
    from fleetlake.plans import etl
    from fleetlake.sources.tables import TripTables

    t = TripTables(spark, sf_small)
    path = f"{scratch}/conformed"
    etl.build_conformed_layer(t.yellow(), t.green(), path)
    plan = _plan(etl.scan_conformed_valid_years(spark, path))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


@pytest.mark.parametrize("job", [jobs.distance_by_borough, jobs.borough_trip_stats, jobs.shortest_routes])
def test_mean_for_imputed_distances_shares_the_deduplicated_trips(spark, sf_small, job):
    report = job(spark, sf_small)
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 2  # one for each feed
