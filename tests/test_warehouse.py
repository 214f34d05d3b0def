"""The warehouse across sessions and runs, text through its CSV files, and rows that don't fit."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import reports
from fleetlake.plans import etl, warehouse
from fleetlake.plans.pricing_export import read_price_csv
from fleetlake.schemas import CRASH_SCHEMA, PRICE_TABLE_SCHEMA
from fleetlake.sources.catalog import bind_by_name
from fleetlake.sources.tables import TripTables
from tests.conftest import data_root
from tests.rows import green_df, green_row, yellow_df, yellow_row


def listed(frame):
    return sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_another_session_reads_all_objects(spark, scratch, name):
    tables, namespace = TripTables(spark, os.path.join(data_root(), name)), f"warehouse_{name.replace('.', '_')}"
    first = listed(warehouse.build_warehouse(spark, tables, scratch, namespace))
    assert len(first) == 18
    assert listed(warehouse.build_warehouse(spark, tables, scratch, namespace)) == first
    other = spark.newSession()
    names = {row.tableName for row in other.sql(f"SHOW TABLES IN {namespace}").collect()}
    assert len(names) == 18 and not any(n.startswith("dev_") for n in names)
    fact, zones, outliers = (other.table(f"{namespace}.{t}") for t in ("fact_green_yellow", "dim_zone_lookup", "outliers_report"))
    expected = {
        "avg_taxi_stats_view": reports.borough_trip_stats(fact, zones),
        "price_hr_view": reports.rides_by_hour_borough(fact, zones),
        "pickups_borough_zone_vw": reports.pickups_by_zone(fact, zones),
        "pickup_by_airport_vw": reports.airport_pickups(fact, zones),
        "view_outliers_by_location": reports.outliers_by_location(outliers),
    }
    for view, report in expected.items():
        assert listed(other.table(f"{namespace}.{view}")) == listed(report), view
    assert listed(other.table(f"{namespace}.subway_data")) == listed(tables.subway())


def test_text_is_unchanged_through_csv(spark, scratch):
    # Text made up to be mistaken for a missing value, a separator or the end of a line.
    texts = ["\\N", "\\\\N", "\\", "a\nb", "a\r\nb", ' "x", ', "", None, "\\n", "plain", ",", '"']
    rows = spark.createDataFrame([(t, i, i, 0.5) for i, t in enumerate(texts)], "borough string, hour int, avg_collision_count long, percent_increase double")
    loaded, rejected = warehouse.through_csv(rows, f"{scratch}/csv", PRICE_TABLE_SCHEMA)
    assert [r.borough for r in loaded.orderBy("hour").collect()] == texts
    assert [r.borough for r in read_price_csv(spark, f"{scratch}/csv").orderBy("hour").collect()] == texts
    assert rejected.count() == 0


def test_rejected_rows_are_as_delivered(spark):
    # Made-up collision reports, one of which has two values that don't convert.
    source = spark.createDataFrame([("1", "2024-01-10", "10451", "kept"), ("x2", "2024-01-10", "not-a-zip", "kept")], "collision_id string, `Crash Date` string, zip_code string, note string")
    loaded, rejected = bind_by_name(source, CRASH_SCHEMA)
    assert loaded.count() == 1
    (row,) = rejected.select(*[F.col(f"`{c}`") for c in source.columns], F.array_sort("failed_columns")).collect()
    assert tuple(row) == ("x2", "2024-01-10", "not-a-zip", "kept", ["collision_id", "zip_code"])


def test_a_development_run_creates_development_tables_only(spark, scratch):
    # Spark lists the session's temporary views under every database; those of other tests don't count.
    earlier = {row.viewName for row in spark.sql("SHOW VIEWS").collect() if row.isTemporary}
    etl.run_trip_etl(spark, yellow_df(spark, [yellow_row()]), green_df(spark, [green_row()]), scratch, "only_dev", "dev")
    created = {row.tableName for row in spark.sql("SHOW TABLES IN only_dev").collect()} - earlier
    assert created == {"dev_fact_green_yellow", "dev_outliers_report"}
