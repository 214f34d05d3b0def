"""Publish the seven reporting views of one environment under SQL names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import reports
from fleetlake.operators import pricing as pricing_sql
from fleetlake.operators.pricing import pricing_view
from fleetlake.sources.catalog import check_environment
from fleetlake.trip_sql import with_trip_relations

# View names; dev views carry the "dev_" prefix.
REPORT_VIEWS = [
    "avg_taxi_stats_view",
    "price_hr_view",
    "pickups_borough_zone_vw",
    "pickup_by_airport_vw",
    "view_outliers_by_location",
    "view_potential_fraud_dates",
    "borough_hr_pricing_view",
]


def publish_report_views(
    spark: SparkSession,
    env: str,
    fact: DataFrame,
    outliers: DataFrame,
    zones: DataFrame,
    price_table: DataFrame,
) -> DataFrame:
    """Register the seven views for ``env`` and return (view_name, row_count).

    The views read the environment's own fact and outlier data, so dev and
    prod reports never mix.
    """
    prefix = "dev_" if check_environment(env) == "dev" else ""
    bodies = [
        reports.borough_trip_stats(fact, zones),
        reports.rides_by_hour_borough(fact, zones),
        reports.pickups_by_zone(fact, zones),
        reports.airport_pickups(fact, zones),
        reports.outliers_by_location(outliers),
        reports.fraud_by_date(outliers),
        pricing_view(price_table),
    ]
    counts = []
    for name, body in zip(REPORT_VIEWS, bodies):
        body.createOrReplaceTempView(prefix + name)
        counts.append(
            spark.table(prefix + name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(prefix + name).alias("view_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


# --- DuckDB statement of the same result (dev environment) -----------------


def _view_counts_sql() -> str:
    bodies = [
        reports.BOROUGH_TRIP_STATS_SQL,
        reports.RIDES_BY_HOUR_BOROUGH_SQL,
        reports.PICKUPS_BY_ZONE_SQL,
        reports.AIRPORT_PICKUPS_SQL,
        reports.OUTLIERS_BY_LOCATION_SQL,
        reports.FRAUD_BY_DATE_SQL,
        pricing_sql.PRICING_VIEW_SQL,
    ]
    parts = [
        f"SELECT 'dev_{name}' AS view_name, (SELECT count(*) FROM ({body.strip()})) AS row_count"
        for name, body in zip(REPORT_VIEWS, bodies)
    ]
    return with_trip_relations("\nUNION ALL\n".join(parts))


# Row count of each published dev view, over the raw tables.
PUBLISH_REPORT_VIEWS_SQL = _view_counts_sql()
