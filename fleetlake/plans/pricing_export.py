"""Collision pricing job: derive, export, load and publish the price table.

The price table is derived from collision counts, exported as CSV with the
display header the dashboard expects, loaded back into the typed price
table by column position (the header names hold spaces and do not match the
table's), and served through the pricing view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.operators.pricing import collision_pricing, pricing_view
from fleetlake.schemas import PRICE_CSV_HEADER, PRICE_TABLE_SCHEMA
from fleetlake.sources.catalog import (
    PRICE_TABLE,
    bind_csv_by_position,
    create_namespace,
    create_table,
    read_csv_fields,
)
from fleetlake.sources.sinks import CSV_NULL, unescape_text, write_csv

PRICING_VIEW = "borough_hr_pricing_view"

# Types of the exported CSV when read back as computed (count as bigint).
PRICE_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("borough", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("avg_collision_count", T.LongType()),
        T.StructField("percent_increase", T.DoubleType()),
    ]
)


def read_price_csv(spark: SparkSession, path: str, schema: T.StructType = PRICE_EXPORT_SCHEMA) -> DataFrame:
    """Read an exported price CSV by position, skipping its header line."""
    return unescape_text(spark.read.schema(schema).options(header=True, escape='"', nullValue=CSV_NULL, multiLine=True).csv(path))


def load_price_table(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Replace ``table`` with the CSV's rows bound by position; return the rejected rows."""
    fields = unescape_text(read_csv_fields(spark, csv_path, len(PRICE_TABLE_SCHEMA.fields), null_value=CSV_NULL))
    loaded, rejected = bind_csv_by_position(fields, PRICE_TABLE_SCHEMA)
    loaded.write.insertInto(table, overwrite=True)
    return rejected


def publish_pricing_view(spark: SparkSession, table: str, view: str = PRICING_VIEW) -> DataFrame:
    """Register the pricing view over the loaded price table and return it."""
    pricing_view(spark.table(table)).createOrReplaceTempView(view)
    return spark.table(view)


def export_collision_pricing(
    spark: SparkSession, crashes: DataFrame, export_path: str, namespace: str, warehouse: str
) -> DataFrame:
    """Run the pricing job and return the exported rows, read back.

    Writes the CSV export at ``export_path``, replaces the price table of
    ``namespace`` and publishes the pricing view over it.
    """
    write_csv(collision_pricing(crashes), export_path, PRICE_CSV_HEADER)
    create_namespace(spark, namespace, f"{warehouse}/{namespace}.db")
    table = f"{namespace}.{PRICE_TABLE}"
    create_table(spark, table, PRICE_TABLE_SCHEMA, f"{warehouse}/{namespace}.db/{PRICE_TABLE}")
    rejected = load_price_table(spark, export_path, table)
    if not rejected.isEmpty():
        raise ValueError(f"price rows that don't fit {table}: {rejected.limit(5).collect()}")
    publish_pricing_view(spark, table)
    return read_price_csv(spark, export_path)
