"""Typed bulk loads of the collision and subway entrance tables.

Both loads carry on past bad rows: a row whose present value does not
convert to the target type is set aside as rejected and the rest is loaded.
Collision reports are matched to the crash table by column name; subway
entrances are bound to the 20-column entrance table by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import CRASH_SCHEMA, SUBWAY_SCHEMA
from fleetlake.sources.catalog import (
    CRASH_TABLE,
    SUBWAY_TABLE,
    append_rows,
    bind_by_name,
    bind_by_position,
    bind_csv_by_position,
    create_namespace,
    create_table,
    read_csv_fields,
)
from fleetlake.sources.sinks import write_flat


def _table(spark: SparkSession, namespace: str, warehouse: str, base: str, schema) -> str:
    create_namespace(spark, namespace, f"{warehouse}/{namespace}.db")
    name = f"{namespace}.{base}"
    create_table(spark, name, schema, f"{warehouse}/{namespace}.db/{base}")
    return name


def load_crash_data(
    spark: SparkSession, source: DataFrame, namespace: str, warehouse: str, rejects_path: str
) -> DataFrame:
    """Replace the crash table with ``source`` matched by name; store rejects.

    Returns the crash table after the load. Rejected rows are written to
    ``rejects_path``.
    """
    table = _table(spark, namespace, warehouse, CRASH_TABLE, CRASH_SCHEMA)
    loaded, rejected = bind_by_name(source, CRASH_SCHEMA)
    write_flat(rejected, rejects_path)
    loaded.write.insertInto(table, overwrite=True)
    return spark.table(table)


def load_subway_entrances(
    spark: SparkSession, source: DataFrame, namespace: str, warehouse: str, rejects_path: str
) -> DataFrame:
    """Append ``source`` bound by position to the entrance table; store rejects.

    Returns the entrance table after the load.
    """
    table = _table(spark, namespace, warehouse, SUBWAY_TABLE, SUBWAY_SCHEMA)
    loaded, rejected = bind_by_position(source, SUBWAY_SCHEMA)
    write_flat(rejected, rejects_path)
    append_rows(loaded, table)
    return spark.table(table)


def load_subway_entrances_csv(
    spark: SparkSession, csv_path: str, namespace: str, warehouse: str, rejects_path: str
) -> DataFrame:
    """Append a subway entrance CSV (header line, 20 fields) to the entrance table.

    Lines with the wrong number of fields or a value that does not convert
    are written to ``rejects_path``. Returns the entrance table after the load.
    """
    table = _table(spark, namespace, warehouse, SUBWAY_TABLE, SUBWAY_SCHEMA)
    fields = read_csv_fields(spark, csv_path, len(SUBWAY_SCHEMA.fields))
    loaded, rejected = bind_csv_by_position(fields, SUBWAY_SCHEMA)
    write_flat(rejected, rejects_path)
    append_rows(loaded, table)
    return spark.table(table)


# --- DuckDB statements of the loaded tables ----------------------------------

LOAD_CRASH_DATA_SQL = """
SELECT crash_date, crash_time, borough, CAST(zip_code AS DECIMAL(38, 0)) AS zip_code, latitude, longitude,
       CAST(collision_id AS DECIMAL(38, 0)) AS collision_id
FROM crash_data
"""
LOAD_SUBWAY_ENTRANCES_SQL = "SELECT * FROM subway_data"
