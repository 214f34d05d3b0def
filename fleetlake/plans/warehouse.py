"""The whole reporting warehouse in one run: tables, stored views and an inventory.

Every table of a run is written to a fresh folder first; only then is the table
pointed at it, so a reader sees the old rows or the new ones, and a run that
fails leaves what was there. The views are stored as statements over these
tables, so every session that uses the catalog can query them, and they follow
each replacement.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.labels import AIRPORT_LABELS
from fleetlake.operators import pricing, reports
from fleetlake.operators.pricing import collision_pricing
from fleetlake.operators.reports import AIRPORT_ZONE_NAMES, CITY_BOROUGHS, EXACT_MEAN_TYPE
from fleetlake.plans.etl import run_trip_etl
from fleetlake.schemas import CODE_LOOKUPS, CRASH_SCHEMA, PRICE_CSV_HEADER, PRICE_TABLE_SCHEMA, SUBWAY_SCHEMA, ZONE_SCHEMA, lookup_schema
from fleetlake.sources import catalog
from fleetlake.sources.sinks import CSV_NULL, unescape_text, write_csv, write_flat
from fleetlake.sources.tables import TripTables
from fleetlake.trip_sql import with_trip_relations


def replace_table(rows: DataFrame, table: str, schema: StructType, path: str) -> None:
    """Write ``rows`` to the fresh folder ``path`` and make ``table`` read it."""
    write_flat(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), path)
    catalog.create_table(rows.sparkSession, table, schema, path)
    catalog.point_table_at(rows.sparkSession, table, path)


def through_csv(rows: DataFrame, path: str, schema: StructType, header: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Export ``rows`` with a header line and bind the file's fields to ``schema``: ``(loaded, rejected)``."""
    write_csv(rows, path, header)
    fields = catalog.read_csv_fields(rows.sparkSession, path, len(schema.fields), null_value=CSV_NULL)
    return catalog.bind_csv_by_position(unescape_text(fields), schema)


def _texts(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _rounded_mean(column: str, digits: int) -> str:
    """SQL of the exact mean, rounded half away from zero; see ``reports.rounded_mean``."""
    exact, n = f"try_cast({column} AS {EXACT_MEAN_TYPE})", f"count({column})"
    doubled = f"(abs(sum({exact})) * CAST({2 * 10**digits} AS DECIMAL(3, 0)) + CAST({n} AS DECIMAL(20, 0)))"
    parts = f"CAST({n} * 2 AS DECIMAL(20, 0))"
    return f"""CASE WHEN count({exact}) < {n} THEN round(avg({column}), {digits})
            WHEN {n} > 0 THEN signum(sum({exact})) * CAST(({doubled} - pmod({doubled}, {parts})) / {parts} AS DOUBLE) / {10**digits}D END"""


def view_statements(namespace: str) -> dict[str, str]:
    """The seven reporting views as Spark SQL over the namespace's production tables."""
    fact, outliers = f"{namespace}.{catalog.FACT_TABLE}", f"{namespace}.{catalog.OUTLIER_TABLE}"
    trips = f"{fact} t JOIN {namespace}.{catalog.ZONE_TABLE} z ON t.pulocationid = z.locationid"
    labels = " ".join(f"WHEN {zone} THEN '{label}'" for zone, label in AIRPORT_LABELS.items())
    return {
        "avg_taxi_stats_view": f"""
SELECT z.borough, {_rounded_mean("t.passenger_count", 1)} AS avg_passenger_count,
       {_rounded_mean("t.trip_distance", 2)} AS avg_trip_distance, {_rounded_mean("t.fare_amount", 2)} AS avg_fare_amount,
       {_rounded_mean("t.tip_amount", 2)} AS avg_tip_amount, {_rounded_mean("t.total_amount", 2)} AS avg_total_amount,
       count(*) AS avg_ride_count
FROM {trips} WHERE z.borough IN ({_texts(CITY_BOROUGHS)}) GROUP BY z.borough""",
        "price_hr_view": f"""
SELECT t.hour AS hour_of_day, t.timeofday AS time_of_day, t.day_of_week, z.borough, count(*) AS ride_count
FROM {trips} WHERE z.borough IN ({_texts(CITY_BOROUGHS)}) GROUP BY t.hour, t.timeofday, t.day_of_week, z.borough""",
        "pickups_borough_zone_vw": f"SELECT z.borough, z.zone, count(*) AS num_of_pickups FROM {trips} GROUP BY z.borough, z.zone",
        "pickup_by_airport_vw": f"""
SELECT z.borough, z.zone AS pickup_zone, t.dolocationid, count(*) AS num_of_pickups, CASE t.dolocationid {labels} END AS airport_dropoff
FROM {trips} WHERE t.dolocationid IN ({", ".join(map(str, AIRPORT_LABELS))}) AND z.zone NOT IN ({_texts(AIRPORT_ZONE_NAMES)})
GROUP BY z.borough, z.zone, t.dolocationid""",
        "view_outliers_by_location": f"SELECT pulocationid, count(*) AS num_outliers FROM {outliers} GROUP BY pulocationid",
        "view_potential_fraud_dates": f"""
SELECT day_of_month, month, year, sum(fare_amount) AS total_fare_amount FROM {outliers} GROUP BY day_of_month, month, year""",
        "borough_hr_pricing_view": f"SELECT borough, hour, avg_collision_count, percent_increase FROM {namespace}.{catalog.PRICE_TABLE}",
    }


def build_warehouse(spark: SparkSession, tables: TripTables, root: str, namespace: str) -> DataFrame:
    """Build or replace the production warehouse of ``namespace`` and list what it holds.

    Entrances and prices are exported as CSV files and loaded from them, as
    dashboards and maps share these files. Rows that don't fit a table are
    stored as delivered under ``<root>/<run>/rejected``. Development tables
    are not touched. Returns ``object_name``, ``object_type`` ('table' or
    'view') and ``row_count`` of 11 tables and 7 views.
    """
    run = f"{root}/{uuid.uuid4().hex[:12]}"
    run_trip_etl(spark, tables.yellow(), tables.green(), root, namespace, "prod")
    crashes = tables.crashes()
    loads = {
        catalog.CRASH_TABLE: (CRASH_SCHEMA, *catalog.bind_by_name(crashes, CRASH_SCHEMA)),
        catalog.SUBWAY_TABLE: (SUBWAY_SCHEMA, *through_csv(tables.subway(), f"{run}/export/entrances", SUBWAY_SCHEMA)),
        catalog.PRICE_TABLE: (PRICE_TABLE_SCHEMA, *through_csv(collision_pricing(crashes), f"{run}/export/prices", PRICE_TABLE_SCHEMA, PRICE_CSV_HEADER)),
    }
    for name, (schema, loaded, rejected) in loads.items():
        write_flat(rejected, f"{run}/rejected/{name}")
        replace_table(loaded, f"{namespace}.{name}", schema, f"{run}/{name}")
    lookups = {catalog.ZONE_TABLE: (tables.zones(), ZONE_SCHEMA)} | {name: (tables.lookup(name), lookup_schema(name)) for name in CODE_LOOKUPS}
    for name, (rows, schema) in lookups.items():
        replace_table(rows, f"{namespace}.{name}", schema, f"{run}/{name}")
    views = view_statements(namespace)
    for name, statement in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {statement}")
    kinds = dict.fromkeys([catalog.FACT_TABLE, catalog.OUTLIER_TABLE, *loads, *lookups], "table") | dict.fromkeys(views, "view")
    counts = [
        spark.table(f"{namespace}.{name}").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for name, kind in kinds.items()
    ]
    return reduce(DataFrame.union, counts)


# --- DuckDB statement of the inventory ----------------------------------------


def _inventory_sql() -> str:
    tables = {
        catalog.FACT_TABLE: "SELECT * FROM clean_trips",
        catalog.OUTLIER_TABLE: "SELECT * FROM outlier_trips",
        catalog.PRICE_TABLE: pricing.COLLISION_PRICING_SQL,
        **{name: f"SELECT * FROM {name}" for name in (catalog.CRASH_TABLE, catalog.SUBWAY_TABLE, catalog.ZONE_TABLE, *CODE_LOOKUPS)},
    }
    views = {
        "avg_taxi_stats_view": reports.BOROUGH_TRIP_STATS_SQL,
        "price_hr_view": reports.RIDES_BY_HOUR_BOROUGH_SQL,
        "pickups_borough_zone_vw": reports.PICKUPS_BY_ZONE_SQL,
        "pickup_by_airport_vw": reports.AIRPORT_PICKUPS_SQL,
        "view_outliers_by_location": reports.OUTLIERS_BY_LOCATION_SQL,
        "view_potential_fraud_dates": reports.FRAUD_BY_DATE_SQL,
        "borough_hr_pricing_view": pricing.PRICING_VIEW_SQL,
    }
    parts = [
        f"SELECT '{name}' AS object_name, '{kind}' AS object_type, (SELECT count(*) FROM ({body.strip()})) AS row_count"
        for kind, objects in (("table", tables), ("view", views))
        for name, body in objects.items()
    ]
    return with_trip_relations("\nUNION ALL\n".join(parts))


BUILD_WAREHOUSE_SQL = _inventory_sql()
