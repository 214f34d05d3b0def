"""Every job against its DuckDB statement, on the smallest folder and on the odd-rows folder."""

from __future__ import annotations

import os

import pytest

from fleetlake.operators import dashboards, distances, joins, pricing, profile, reports, routes
from fleetlake.operators.conform import CONFORMED_TRIPS_SQL
from fleetlake.plans import jobs, loads, views, warehouse
from fleetlake.sources import feeds
from fleetlake.trip_sql import with_trip_relations
from tests.compare import assert_same, duckdb_over
from tests.conftest import data_root

T = with_trip_relations

# job name -> (DuckDB statement, whether row order is part of the result)
CASES = {
    "conform_trip_feeds": (CONFORMED_TRIPS_SQL, False),
    "clean_trips": (T("SELECT * FROM clean_trips"), False),
    "outlier_report": (T("SELECT * FROM outlier_trips"), False),
    "trip_etl_full_refresh": (T("SELECT * FROM clean_trips"), False),
    "refresh_conformed_months": (CONFORMED_TRIPS_SQL, False),
    "read_conformed_months": (T("SELECT * FROM conformed_trips WHERE year IN (2023, 2024)"), False),
    "duration_by_weekday": (T(reports.DURATION_BY_WEEKDAY_SQL), False),
    "duration_by_timeofday": (T(reports.DURATION_BY_TIMEOFDAY_SQL), False),
    "duration_by_taxi_type": (T(reports.DURATION_BY_TAXI_TYPE_SQL), False),
    "distance_by_borough": (T(reports.DISTANCE_BY_BOROUGH_SQL), False),
    "distance_by_timeofday": (T(reports.DISTANCE_BY_TIMEOFDAY_SQL), False),
    "distance_by_taxi_type": (T(reports.DISTANCE_BY_TAXI_TYPE_SQL), False),
    "fare_by_timeofday": (T(reports.FARE_BY_TIMEOFDAY_SQL), False),
    "fare_by_taxi_type": (T(reports.FARE_BY_TAXI_TYPE_SQL), False),
    "fare_by_payment_type": (T(reports.FARE_BY_PAYMENT_TYPE_SQL), False),
    "congestion_by_hour": (T(reports.CONGESTION_BY_HOUR_SQL), True),
    "congestion_by_weekday_zone": (T(reports.CONGESTION_BY_WEEKDAY_ZONE_SQL), True),
    "passenger_demand": (T(reports.PASSENGER_DEMAND_SQL), False),
    "borough_trip_stats": (T(reports.BOROUGH_TRIP_STATS_SQL), True),
    "borough_trip_stats_legacy": (T(reports.BOROUGH_TRIP_STATS_LEGACY_SQL), True),
    "rides_by_hour_borough": (T(reports.RIDES_BY_HOUR_BOROUGH_SQL), True),
    "rides_by_hour_borough_legacy": (T(reports.RIDES_BY_HOUR_BOROUGH_LEGACY_SQL), True),
    "pickups_by_zone": (T(reports.PICKUPS_BY_ZONE_SQL), True),
    "airport_pickups": (T(reports.AIRPORT_PICKUPS_SQL), True),
    "outliers_by_location": (T(reports.OUTLIERS_BY_LOCATION_SQL), True),
    "fraud_by_date": (T(reports.FRAUD_BY_DATE_SQL), True),
    "count_zero_distance": (T(profile.COUNT_ZERO_DISTANCE_SQL), False),
    "count_long_trips": (T(profile.COUNT_LONG_TRIPS_SQL), False),
    "count_high_fares": (T(profile.COUNT_HIGH_FARES_SQL), False),
    "passenger_histogram": (T(profile.PASSENGER_HISTOGRAM_SQL), True),
    "trips_by_year": (T(profile.TRIPS_BY_YEAR_SQL), False),
    "discrete_profile": (T(profile.DISCRETE_PROFILE_SQL), False),
    "continuous_profile": (T(profile.CONTINUOUS_PROFILE_SQL), False),
    "distance_percentiles": (T(profile.DISTANCE_PERCENTILES_SQL), False),
    "fare_percentiles": (T(profile.FARE_PERCENTILES_SQL), False),
    "conformed_quality_summary": (T(profile.CONFORMED_QUALITY_SUMMARY_SQL), False),
    "count_collisions": (pricing.COUNT_COLLISIONS_SQL, False),
    "collision_pricing_export": (pricing.COLLISION_PRICING_SQL, False),
    "pricing_view": (pricing.PRICING_VIEW_SQL, False),
    "pricing_checksum": (pricing.PRICING_CHECKSUM_SQL, False),
    "borough_pricing": (pricing.BOROUGH_PRICING_SQL, False),
    "rank_price_increases": (pricing.RANK_PRICE_INCREASES_SQL, True),
    "collisions_by_borough": (pricing.COLLISIONS_BY_BOROUGH_SQL, False),
    "collisions_by_zip": (pricing.COLLISIONS_BY_ZIP_SQL, False),
    "collisions_by_hour": (pricing.COLLISIONS_BY_HOUR_SQL, False),
    "avg_rides_by_weekday_period": (T(dashboards.AVG_RIDES_BY_WEEKDAY_PERIOD_SQL), False),
    "rides_vs_collisions": (T(dashboards.RIDES_VS_COLLISIONS_SQL), False),
    "shortest_routes": (T(dashboards.SHORTEST_ROUTES_SQL), False),
    "route_peak_hour": (T(dashboards.ROUTE_PEAK_HOUR_SQL), False),
    "subway_zone_overlay": (T(dashboards.SUBWAY_ZONE_OVERLAY_SQL), False),
    "next_fare_wait": (T(routes.NEXT_FARE_WAIT_SQL), False),
    "airport_zone_premium": (T(dashboards.AIRPORT_ZONE_PREMIUM_SQL), False),
    "zone_centroid_distances": (distances.ZONE_CENTROID_DISTANCES_SQL, False),
    "subway_distance_adjustment": (distances.SUBWAY_DISTANCE_ADJUSTMENT_SQL, False),
    "load_crash_data": (loads.LOAD_CRASH_DATA_SQL, False),
    "load_subway_entrances": (loads.LOAD_SUBWAY_ENTRANCES_SQL, False),
    "seed_dimensions": ("SELECT * FROM dim_zone_lookup", False),
    "stream_conform_trips": (CONFORMED_TRIPS_SQL, False),
    "stream_outlier_alerts": (T("SELECT * FROM outlier_trips"), False),
    "stream_collision_counts": (pricing.COLLISION_PRICING_SQL, False),
    "decode_trip_codes": (T(joins.DECODE_TRIP_CODES_SQL), False),
    "monthly_trip_volume": (T(profile.MONTHLY_TRIP_VOLUME_SQL), True),
    "repeat_histogram": (profile.REPEAT_HISTOGRAM_SQL, False),
    "check_feed_schemas": (feeds.CHECK_FEED_SCHEMAS_SQL, False),
    "build_warehouse": (warehouse.BUILD_WAREHOUSE_SQL, False),
    "publish_report_views": (views.PUBLISH_REPORT_VIEWS_SQL, False),
    "outlier_rate_by_zone": (T(reports.OUTLIER_RATE_BY_ZONE_SQL), False),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, folder, name):
    path, con = folder
    sql, ordered = CASES[name]
    assert_same(getattr(jobs, name)(spark, path), con, sql, ordered=ordered)


def test_shortest_routes_order(spark, folder):
    path, _ = folder
    rows = jobs.shortest_routes(spark, path).collect()
    keys = [(r["min_trip_distance"], r["avg_trip_distance"]) for r in rows]
    assert all(a[0] <= b[0] for a, b in zip(keys, keys[1:]))
