"""Ready-to-run jobs, one per published query, each taking a data folder.

Every function here has the signature ``(spark, data_folder) -> DataFrame``:
it reads the input tables of ``data_folder`` (see ``TripTables``), runs the
operators and returns the result. Reports over clean trips build the fact
lazily from the raw feeds, so the whole chain - deduplication, cleaning,
imputation, joins and aggregation - is one Catalyst plan. Jobs that write
layers or tables do so under a fresh folder in the cluster's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import clean as cleaning
from fleetlake.operators import conform as conforming
from fleetlake.operators import dashboards, distances, forecast, joins, pricing, profile, reports, routes
from fleetlake.plans import etl, loads, pricing_export, views, warehouse
from fleetlake.sources.workspace import new_run_folder
from fleetlake.sources import catalog, feeds
from fleetlake.sources.catalog import check_environment
from fleetlake.sources.sinks import write_flat
from fleetlake.sources.tables import TripTables
from fleetlake.streaming import collisions as collision_streams
from fleetlake.streaming import landing


def _run_namespace(run_folder: str) -> str:
    """A catalog namespace private to one run, named after its folder."""
    return "fleetlake_" + run_folder.rsplit("-", 1)[-1]


def conformed_from_raw(spark: SparkSession, data_folder: str) -> DataFrame:
    """Conformed trips of both raw feeds (lazy)."""
    t = TripTables(spark, data_folder)
    return conforming.conform_trip_feeds(t.yellow(), t.green())


def fact_from_raw(spark: SparkSession, data_folder: str) -> DataFrame:
    """Clean trips of both raw feeds (lazy)."""
    return cleaning.clean_trips(conformed_from_raw(spark, data_folder))


def outliers_from_raw(spark: SparkSession, data_folder: str) -> DataFrame:
    """Possible-fraud trips of both raw feeds (lazy)."""
    return cleaning.possible_fraud(conformed_from_raw(spark, data_folder))


# --- conforming, cleaning and the layer jobs --------------------------------


def conform_trip_feeds(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the conformed layer (partitioned, replaced whole) and read it back."""
    t = TripTables(spark, data_folder)
    layers = etl.TripLayers(new_run_folder(spark, "conform"))
    etl.build_conformed_layer(t.yellow(), t.green(), layers.conformed)
    return etl.read_conformed(spark, layers.conformed)


def _transformed(spark: SparkSession, data_folder: str) -> etl.TripLayers:
    t = TripTables(spark, data_folder)
    layers = etl.TripLayers(new_run_folder(spark, "transform"))
    etl.build_conformed_layer(t.yellow(), t.green(), layers.conformed)
    etl.build_transformed_layers(spark, layers)
    return layers


def clean_trips(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the conformed and transformed layers and read back the trip fact."""
    return spark.read.parquet(_transformed(spark, data_folder).fact)


def outlier_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the outlier set, unpartitioned and replaced whole, and read it back.

    Only possible-fraud trips leave the scan of the raw feeds; no other layer is written.
    """
    layers = etl.TripLayers(new_run_folder(spark, "outliers"))
    write_flat(outliers_from_raw(spark, data_folder), layers.outliers)
    return spark.read.parquet(layers.outliers)


def trip_etl_full_refresh(spark: SparkSession, data_folder: str, env: str = "dev") -> DataFrame:
    """Run the whole trip job for ``env`` and return the environment's fact table."""
    check_environment(env)
    t = TripTables(spark, data_folder)
    root = new_run_folder(spark, "trip-etl")
    namespace = _run_namespace(root)
    return etl.run_trip_etl(spark, t.yellow(), t.green(), root, namespace, env)


# Months re-conformed by the registered refresh job.
REFRESH_MONTHS = ((2023, 12), (2024, 2))


def refresh_conformed_months(spark: SparkSession, data_folder: str, months=REFRESH_MONTHS) -> DataFrame:
    """Build the conformed layer, re-conform ``months`` in place and read the layer."""
    t = TripTables(spark, data_folder)
    layers = etl.TripLayers(new_run_folder(spark, "refresh"))
    etl.build_conformed_layer(t.yellow(), t.green(), layers.conformed)
    etl.refresh_conformed_months(t.yellow(), t.green(), layers.conformed, months)
    return etl.read_conformed(spark, layers.conformed)


# Years read back by the registered partition-reading job; None means all months.
READ_YEARS = (2023, 2024)
READ_MONTHS = None


def read_conformed_months(spark: SparkSession, data_folder: str, years=READ_YEARS, months=READ_MONTHS) -> DataFrame:
    """Build the conformed layer and read back only the chosen years and months."""
    t = TripTables(spark, data_folder)
    layers = etl.TripLayers(new_run_folder(spark, "read-months"))
    etl.build_conformed_layer(t.yellow(), t.green(), layers.conformed)
    return etl.read_conformed(spark, layers.conformed, years, months)


def check_feed_schemas(spark: SparkSession, data_folder: str) -> DataFrame:
    """Presence and type of every required raw column in both feeds."""
    t = TripTables(spark, data_folder)
    return feeds.check_feed_schemas(spark, {"yellow": t.yellow(), "green": t.green()})


def decode_trip_codes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Clean trips with vendor, rate code, payment, trip type and flag labels."""
    t = TripTables(spark, data_folder)
    lk = t.code_lookups()
    return joins.decode_trip_codes(
        fact_from_raw(spark, data_folder),
        lk["dim_vendor_id"],
        lk["dim_ratecode"],
        lk["dim_payment_type"],
        lk["dim_trip_type"],
        lk["dim_store_fwd_flag"],
    )


# --- trip analysis ------------------------------------------------------------


def duration_by_weekday(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean trip duration per day of week over clean trips."""
    return reports.duration_by_weekday(fact_from_raw(spark, data_folder))


def duration_by_timeofday(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean trip duration per time of day over clean trips."""
    return reports.duration_by_timeofday(fact_from_raw(spark, data_folder))


def duration_by_taxi_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean trip duration per feed over clean trips."""
    return reports.duration_by_taxi_type(fact_from_raw(spark, data_folder))


def distance_by_borough(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean trip distance per pickup borough over clean trips, non-city boroughs included."""
    t = TripTables(spark, data_folder)
    return reports.distance_by_borough(fact_from_raw(spark, data_folder), t.zones())


def distance_by_timeofday(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean trip distance per time of day over clean trips."""
    return reports.distance_by_timeofday(fact_from_raw(spark, data_folder))


def distance_by_taxi_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean trip distance per feed over clean trips."""
    return reports.distance_by_taxi_type(fact_from_raw(spark, data_folder))


def fare_by_timeofday(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean fare per time of day over clean trips."""
    return reports.fare_by_timeofday(fact_from_raw(spark, data_folder))


def fare_by_taxi_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean fare per feed over clean trips."""
    return reports.fare_by_taxi_type(fact_from_raw(spark, data_folder))


def fare_by_payment_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean fare per raw payment code over clean trips."""
    return reports.fare_by_payment_type(fact_from_raw(spark, data_folder))


def congestion_by_hour(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rides and mean duration per pickup hour, in hour order."""
    return reports.congestion_by_hour(fact_from_raw(spark, data_folder))


def congestion_by_weekday_zone(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rides and mean duration per day of week and pickup zone id."""
    return reports.congestion_by_weekday_zone(fact_from_raw(spark, data_folder))


def passenger_demand(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rides per day of week, time of day and pickup zone id."""
    return reports.passenger_demand(fact_from_raw(spark, data_folder))


# --- reporting views ----------------------------------------------------------


def borough_trip_stats(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rounded trip means and ride counts per city borough."""
    t = TripTables(spark, data_folder)
    return reports.borough_trip_stats(fact_from_raw(spark, data_folder), t.zones())


def borough_trip_stats_legacy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Borough statistics with the published ride count (sum of vendor ids)."""
    t = TripTables(spark, data_folder)
    return reports.borough_trip_stats(fact_from_raw(spark, data_folder), t.zones(), legacy=True)


def rides_by_hour_borough(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rides per hour, time of day, day of week and city borough, busiest first."""
    t = TripTables(spark, data_folder)
    return reports.rides_by_hour_borough(fact_from_raw(spark, data_folder), t.zones())


def rides_by_hour_borough_legacy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Hourly borough rides as published (sum of vendor ids)."""
    t = TripTables(spark, data_folder)
    return reports.rides_by_hour_borough(fact_from_raw(spark, data_folder), t.zones(), legacy=True)


def pickups_by_zone(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pickups per borough and zone name, busiest first."""
    t = TripTables(spark, data_folder)
    return reports.pickups_by_zone(fact_from_raw(spark, data_folder), t.zones())


def airport_pickups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pickup zones sending the most clean trips to each airport."""
    t = TripTables(spark, data_folder)
    return reports.airport_pickups(fact_from_raw(spark, data_folder), t.zones())


def outliers_by_location(spark: SparkSession, data_folder: str) -> DataFrame:
    """Possible-fraud trips per pickup zone id."""
    return reports.outliers_by_location(outliers_from_raw(spark, data_folder))


def outlier_rate_by_zone(spark: SparkSession, data_folder: str) -> DataFrame:
    """Share of each pickup zone's valid-year trips that are possible fraud."""
    t = TripTables(spark, data_folder)
    return reports.outlier_rate_by_zone(conformed_from_raw(spark, data_folder), t.zones())


def fraud_by_date(spark: SparkSession, data_folder: str) -> DataFrame:
    """Total fare of possible-fraud trips per pickup date."""
    return reports.fraud_by_date(outliers_from_raw(spark, data_folder))


# --- data-quality profiles (conformed trips, before cleaning) ------------------


def count_zero_distance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Conformed trips with a distance of exactly zero."""
    return profile.count_zero_distance(conformed_from_raw(spark, data_folder))


def count_long_trips(spark: SparkSession, data_folder: str) -> DataFrame:
    """Conformed trips longer than 60 miles."""
    return profile.count_long_trips(conformed_from_raw(spark, data_folder))


def count_high_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Conformed trips with a fare above 300."""
    return profile.count_high_fares(conformed_from_raw(spark, data_folder))


def passenger_histogram(spark: SparkSession, data_folder: str) -> DataFrame:
    """Conformed trips per passenger count, missing counts last."""
    return profile.passenger_histogram(conformed_from_raw(spark, data_folder))


def trips_by_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Conformed trips per pickup year."""
    return profile.trips_by_year(conformed_from_raw(spark, data_folder))


def discrete_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Value frequencies of nine code-like conformed columns."""
    return profile.discrete_profile(conformed_from_raw(spark, data_folder))


def continuous_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean and sample deviation of twelve conformed measures."""
    return profile.continuous_profile(conformed_from_raw(spark, data_folder))


def distance_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean, median and exact percentiles of conformed trip distances."""
    return profile.distance_percentiles(conformed_from_raw(spark, data_folder))


def fare_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean, median and exact percentiles of conformed fares."""
    return profile.fare_percentiles(conformed_from_raw(spark, data_folder))


def trip_percentiles_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Approximate distance and fare percentiles over conformed trips."""
    return profile.approx_percentiles(conformed_from_raw(spark, data_folder))


def monthly_trip_volume(spark: SparkSession, data_folder: str) -> DataFrame:
    """Conformed trips per pickup year, month and feed."""
    return profile.monthly_trip_volume(conformed_from_raw(spark, data_folder))


def repeat_histogram(spark: SparkSession, data_folder: str) -> DataFrame:
    """How often raw records repeat, per feed."""
    t = TripTables(spark, data_folder)
    return profile.repeat_histogram({"yellow": t.yellow(), "green": t.green()})


def conformed_quality_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """One row of data-quality counts over the raw and conformed trips."""
    t = TripTables(spark, data_folder)
    return profile.conformed_quality_summary(
        t.yellow(), t.green(), conformed_from_raw(spark, data_folder), t.zones()
    )


# --- collision pricing and collision dashboards ----------------------------------


def _prices(spark: SparkSession, data_folder: str) -> DataFrame:
    return pricing.collision_pricing(TripTables(spark, data_folder).crashes())


def count_collisions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Collision reports carrying an id."""
    return pricing.count_collisions(TripTables(spark, data_folder).crashes())


def collision_pricing_export(spark: SparkSession, data_folder: str) -> DataFrame:
    """Derive the price table, export it as CSV, load it and publish its view."""
    root = new_run_folder(spark, "pricing")
    namespace = _run_namespace(root)
    crashes = TripTables(spark, data_folder).crashes()
    return pricing_export.export_collision_pricing(spark, crashes, f"{root}/export", namespace, f"{root}/warehouse")


def pricing_view(spark: SparkSession, data_folder: str) -> DataFrame:
    """The pricing view over the loaded price table (count stored as int)."""
    root = new_run_folder(spark, "pricing-view")
    namespace = _run_namespace(root)
    crashes = TripTables(spark, data_folder).crashes()
    pricing_export.export_collision_pricing(spark, crashes, f"{root}/export", namespace, f"{root}/warehouse")
    return spark.table(pricing_export.PRICING_VIEW)


def pricing_checksum(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum of the rounded price increases."""
    return pricing.pricing_checksum(_prices(spark, data_folder))


# Borough selected by the registered single-borough price query.
PRICING_BOROUGH = "BRONX"


def borough_pricing(spark: SparkSession, data_folder: str, borough: str = PRICING_BOROUGH) -> DataFrame:
    """One borough's hourly price increases."""
    return pricing.pricing_for_borough(_prices(spark, data_folder), borough)


def rank_price_increases(spark: SparkSession, data_folder: str) -> DataFrame:
    """Borough-hours by descending price increase."""
    return pricing.rank_price_increases(_prices(spark, data_folder))


def collisions_by_borough(spark: SparkSession, data_folder: str) -> DataFrame:
    """Collision count and share per borough."""
    return pricing.collisions_by_borough(TripTables(spark, data_folder).crashes())


def collisions_by_zip(spark: SparkSession, data_folder: str, borough=None, weekday=None) -> DataFrame:
    """Collision count per ZIP code, optionally filtered."""
    return pricing.collisions_by_zip(TripTables(spark, data_folder).crashes(), borough, weekday)


def collisions_by_hour(spark: SparkSession, data_folder: str, borough=None, weekday=None) -> DataFrame:
    """Collision count per hour of day, optionally filtered."""
    return pricing.collisions_by_hour(TripTables(spark, data_folder).crashes(), borough, weekday)


# --- trip dashboards -----------------------------------------------------------------


def avg_rides_by_weekday_period(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mean daily rides per day of week and time of day."""
    return dashboards.avg_rides_by_weekday_period(fact_from_raw(spark, data_folder))


def rides_vs_collisions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rides and collisions side by side per borough, day of week and hour."""
    t = TripTables(spark, data_folder)
    return dashboards.rides_vs_collisions(fact_from_raw(spark, data_folder), t.zones(), t.crashes())


def shortest_routes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Trip count and least and mean distance and duration per route, shortest first."""
    t = TripTables(spark, data_folder)
    return dashboards.shortest_routes(fact_from_raw(spark, data_folder), t.zones())


def route_peak_hour(spark: SparkSession, data_folder: str) -> DataFrame:
    """Busiest pickup hour of each route."""
    return dashboards.route_peak_hour(fact_from_raw(spark, data_folder))


def fastest_zone_paths(spark: SparkSession, data_folder: str) -> DataFrame:
    """The fastest way between any two zones, by the mean times of observed trips."""
    return routes.fastest_paths(routes.route_times(fact_from_raw(spark, data_folder)))


def next_fare_wait(spark: SparkSession, data_folder: str) -> DataFrame:
    """How long cabs wait for the next fare where they dropped one off, by zone and hour."""
    return routes.next_fare_wait(fact_from_raw(spark, data_folder))


# First day whose trips count for the registered forecast, and the month that it foresees.
FORECAST_FROM = date(2023, 9, 1)
FORECAST_MONTH = date(2024, 5, 1)


def forecast_zone_demand(spark: SparkSession, data_folder: str, first_day: date = FORECAST_FROM, month: date = FORECAST_MONTH) -> DataFrame:
    """Rides to expect per pickup zone, date and hour of a month, beside those that took place."""
    t = TripTables(spark, data_folder)
    return forecast.forecast_zone_demand(fact_from_raw(spark, data_folder), t.zones(), first_day, month)


def subway_zone_overlay(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pickups per zone and subway entrances as two labelled layers."""
    t = TripTables(spark, data_folder)
    return dashboards.subway_zone_overlay(fact_from_raw(spark, data_folder), t.zones(), t.subway())


def zone_centroid_distances(spark: SparkSession, data_folder: str) -> DataFrame:
    """Each taxi zone's nearest subway entrance and its distance."""
    t = TripTables(spark, data_folder)
    return distances.zone_centroid_distances(t.zones(), t.table("zone_centroids"), t.subway())


def subway_distance_adjustment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fares raised by the distance from the pickup point to the nearest subway entrance."""
    t = TripTables(spark, data_folder)
    return distances.subway_distance_adjustment(t.table("gps_tripdata"), t.subway())


def airport_zone_premium(spark: SparkSession, data_folder: str) -> DataFrame:
    """Each zone's airport-bound pickups against its borough's median."""
    t = TripTables(spark, data_folder)
    return dashboards.airport_zone_premium(fact_from_raw(spark, data_folder), t.zones())


# --- loads, lookups and views ---------------------------------------------------------


def load_crash_data(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load collision reports into the typed crash table (name-matched)."""
    root = new_run_folder(spark, "load-crashes")
    namespace = _run_namespace(root)
    source = TripTables(spark, data_folder).crashes()
    return loads.load_crash_data(spark, source, namespace, f"{root}/warehouse", f"{root}/rejected")


def load_subway_entrances(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load subway entrances into the typed 20-column table (by position)."""
    root = new_run_folder(spark, "load-subway")
    namespace = _run_namespace(root)
    source = TripTables(spark, data_folder).subway()
    return loads.load_subway_entrances(spark, source, namespace, f"{root}/warehouse", f"{root}/rejected")


def seed_dimensions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Create and fill the six lookup tables; return the stored zone lookup."""
    t = TripTables(spark, data_folder)
    root = new_run_folder(spark, "seed")
    namespace = _run_namespace(root)
    return catalog.seed_dimensions(spark, namespace, f"{root}/warehouse", t.zones(), t.code_lookups())


def build_warehouse(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the production warehouse, with its stored views, and list its objects and their rows."""
    root = new_run_folder(spark, "warehouse")
    return warehouse.build_warehouse(spark, TripTables(spark, data_folder), root, _run_namespace(root))


def publish_report_views(spark: SparkSession, data_folder: str, env: str = "dev") -> DataFrame:
    """Load ``env``'s tables, publish the seven reporting views over them, count their rows.

    The views read the environment's stored fact, outlier and price tables,
    as dashboards do, rather than recomputing the trips for each view.
    """
    check_environment(env)
    t = TripTables(spark, data_folder)
    root = new_run_folder(spark, "views")
    namespace = _run_namespace(root)
    fact = etl.run_trip_etl(spark, t.yellow(), t.green(), root, namespace, env)
    outliers = spark.table(catalog.env_table(namespace, env, catalog.OUTLIER_TABLE))
    pricing_export.export_collision_pricing(spark, t.crashes(), f"{root}/export", namespace, f"{root}/warehouse")
    price_table = spark.table(f"{namespace}.{catalog.PRICE_TABLE}")
    return views.publish_report_views(spark, env, fact, outliers, t.zones(), price_table)


# --- streaming ------------------------------------------------------------------------


def stream_conform_trips(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream both raw feeds into the conformed layer and read it back."""
    t = TripTables(spark, data_folder)
    root = new_run_folder(spark, "stream-conform")
    yellow, green = t.stream_path("yellow_tripdata"), t.stream_path("green_tripdata")
    return landing.stream_conform_trips(spark, yellow, green, f"{root}/conformed", f"{root}/checkpoint")


def stream_outlier_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream both raw feeds into the outlier alerts and read them back."""
    t = TripTables(spark, data_folder)
    root = new_run_folder(spark, "stream-outliers")
    yellow, green = t.stream_path("yellow_tripdata"), t.stream_path("green_tripdata")
    return landing.stream_outlier_alerts(spark, yellow, green, f"{root}/outliers", f"{root}/checkpoint")


def stream_collision_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream collision reports into the running price table and read it back."""
    t = TripTables(spark, data_folder)
    root = new_run_folder(spark, "stream-collisions")
    return collision_streams.stream_collision_counts(
        spark, t.stream_path("crash_data"), f"{root}/prices", f"{root}/checkpoint"
    )
