"""Catalog tables of the star schema and the typed loads into them.

Tables are created from ``StructType`` values as external Parquet tables
under a given folder. Loads bind source columns to the target either by
name (case ignored, spaces read as underscores, extra columns ignored) or by
position, convert each value with ``try_cast`` and set aside every row in
which a present value does not convert, so one bad row never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.schemas import (
    CODE_LOOKUPS,
    CRASH_SCHEMA,
    PRICE_TABLE_SCHEMA,
    SUBWAY_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
    lookup_schema,
)

FACT_TABLE = "fact_green_yellow"
OUTLIER_TABLE = "outliers_report"
CRASH_TABLE = "crash_data"
SUBWAY_TABLE = "subway_data"
PRICE_TABLE = "borough_hr_pricing"
ZONE_TABLE = "dim_zone_lookup"

# Table-name prefix of each environment.
ENVIRONMENT_PREFIXES = {"prod": "", "dev": "dev_"}


def check_environment(env: str) -> str:
    """Return ``env`` if it is 'dev' or 'prod'; refuse anything else."""
    if env not in ENVIRONMENT_PREFIXES:
        raise ValueError(f"environment must be 'dev' or 'prod', not {env!r}")
    return env


def env_table(namespace: str, env: str, base: str) -> str:
    """Qualified name of an environment's table, e.g. ``ns.dev_fact_green_yellow``."""
    return f"{namespace}.{ENVIRONMENT_PREFIXES[check_environment(env)]}{base}"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Create an external Parquet table at ``path`` unless it exists."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def create_trip_tables(spark: SparkSession, namespace: str, folder: str, env: str) -> None:
    """Create the namespace and one environment's fact and outlier tables, each in its own folder."""
    create_namespace(spark, namespace, f"{folder}/{namespace}.db")
    for base in (FACT_TABLE, OUTLIER_TABLE):
        name = env_table(namespace, env, base)
        create_table(spark, name, TRIP_SCHEMA, f"{folder}/{namespace}.db/{name.removeprefix(namespace + '.')}")


def create_tables(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create both environments' trip tables and the typed crash, subway and price tables."""
    for env in ENVIRONMENT_PREFIXES:
        create_trip_tables(spark, namespace, folder, env)
    for base, schema in ((CRASH_TABLE, CRASH_SCHEMA), (SUBWAY_TABLE, SUBWAY_SCHEMA), (PRICE_TABLE, PRICE_TABLE_SCHEMA)):
        create_table(spark, f"{namespace}.{base}", schema, f"{folder}/{namespace}.db/{base}")


def seed_dimensions(
    spark: SparkSession, namespace: str, folder: str, zones: DataFrame, code_lookups: dict[str, DataFrame]
) -> DataFrame:
    """Create and fill the zone lookup and the five code lookups.

    Each table is replaced with exactly the given rows, typed by its schema;
    text is kept as given. Returns the stored zone lookup.
    """
    create_namespace(spark, namespace, f"{folder}/{namespace}.db")
    inputs = {ZONE_TABLE: (zones, ZONE_SCHEMA)}
    for name in CODE_LOOKUPS:
        inputs[name] = (code_lookups[name], lookup_schema(name))
    for name, (df, schema) in inputs.items():
        full = f"{namespace}.{name}"
        create_table(spark, full, schema, f"{folder}/{namespace}.db/{name}")
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        typed.write.insertInto(full, overwrite=True)
    return spark.table(f"{namespace}.{ZONE_TABLE}")


def _normal_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


#: Column of rejected rows that names the target columns whose values did not convert.
FAILED_COLUMNS = "failed_columns"


def _convert(
    source: DataFrame, pairs: list[tuple[Column | None, T.StructField]], extra_failure: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Convert bound source columns to target fields; split off rows that fail.

    ``pairs`` gives, for each target field, the source column bound to it or
    None. A row is rejected when a bound value is present but its conversion
    is NULL, or when ``extra_failure`` holds. Rejected rows keep the source's
    columns as delivered, with ``failed_columns`` naming what did not convert.
    """
    converted, failures = [], []
    for src, field in pairs:
        value = F.lit(None).cast(field.dataType) if src is None else src.try_cast(field.dataType)
        converted.append(value.alias(field.name))
        if src is not None:
            failures.append(F.when(src.isNotNull() & value.isNull(), F.lit(field.name)))
    failed = F.array_compact(F.array(*failures))
    bad = F.size(failed) > 0
    if extra_failure is not None:
        bad = bad | extra_failure
    return source.where(~bad).select(*converted), source.where(bad).withColumn(FAILED_COLUMNS, failed)


def bind_by_name(source: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)`` with source columns matched to ``schema`` by name.

    Names match ignoring case and reading spaces as underscores; extra source
    columns are ignored and a target column without a source is NULL.
    Rejected rows are as delivered, plus ``failed_columns``.
    """
    by_name = {_normal_name(f.name): f.name for f in source.schema.fields}
    pairs = []
    for field in schema.fields:
        actual = by_name.get(_normal_name(field.name))
        pairs.append((F.col(f"`{actual}`") if actual is not None else None, field))
    return _convert(source, pairs)


def bind_by_position(source: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)`` with source columns bound to ``schema`` by position.

    The source must have exactly as many columns as the target.
    """
    if len(source.columns) != len(schema.fields):
        raise ValueError(
            f"positional load needs {len(schema.fields)} columns, source has {len(source.columns)}"
        )
    pairs = [(F.col(f"`{name}`"), field) for name, field in zip(source.columns, schema.fields)]
    return _convert(source, pairs)


CORRUPT_RECORD = "_corrupt_record"


def read_csv_fields(spark: SparkSession, path: str, width: int, header: bool = True, null_value: str = "") -> DataFrame:
    """Read a CSV as ``width`` text fields plus the malformed-record column.

    Fields may be double-quoted, with quotes doubled inside. Every field is
    read as text so that type checks happen in one place (``bind_csv_by_position``).
    A line with fewer or more fields than ``width`` gets its text in
    ``_corrupt_record``; as every field is selected downstream, the parser
    checks whole lines rather than only the columns a later query uses.
    Quoted fields may hold line breaks, so a file is read by one task; exports
    consist of many files. Fields equal to ``null_value`` are NULL.
    """
    fields = [T.StructField(f"c{i}", T.StringType()) for i in range(width)]
    schema = T.StructType(fields + [T.StructField(CORRUPT_RECORD, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", null_value)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .csv(path)
    )


def bind_csv_by_position(fields: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)`` from ``read_csv_fields`` output bound to ``schema`` by position.

    A row is rejected when its field count is wrong or a present value does
    not convert to its column's type. Rejected rows hold the text of each
    field under the target's name, and the whole line where the count is wrong.
    """
    names = [name for name in fields.columns if name != CORRUPT_RECORD]
    if len(names) != len(schema.fields):
        raise ValueError(f"positional load needs {len(schema.fields)} fields, CSV has {len(names)}")
    named = fields.select(*[F.col(name).alias(field.name) for name, field in zip(names, schema.fields)], CORRUPT_RECORD)
    pairs = [(F.col(field.name), field) for field in schema.fields]
    return _convert(named, pairs, extra_failure=F.col(CORRUPT_RECORD).isNotNull())


def load_skip_bad_rows(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)`` rows of a headed CSV bound to ``schema`` by position.

    A line with the wrong number of fields, or with a value that does not
    convert, is rejected; the rest loads.
    """
    return bind_csv_by_position(read_csv_fields(spark, path, len(schema.fields)), schema)


def load_by_name(source: DataFrame, table: str, overwrite: bool = True) -> DataFrame:
    """Load ``source`` into ``table`` matching columns by name; return the rejected rows.

    Names match ignoring case and reading spaces as underscores. Rows whose
    present values do not convert are not loaded; the load carries on.
    """
    target = source.sparkSession.table(table).schema
    loaded, rejected = bind_by_name(source, target)
    loaded.write.insertInto(table, overwrite=overwrite)
    return rejected


def load_by_position(source: DataFrame, table: str, overwrite: bool = False) -> DataFrame:
    """Load ``source`` into ``table`` binding columns by position; return the rejected rows."""
    target = source.sparkSession.table(table).schema
    loaded, rejected = bind_by_position(source, target)
    loaded.write.insertInto(table, overwrite=overwrite)
    return rejected


def full_refresh(df: DataFrame, table: str) -> None:
    """Empty ``table`` and load ``df`` into it, columns matched by name (case ignored)."""
    spark = df.sparkSession
    target = spark.table(table).schema
    by_name = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [f.name for f in target.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"cannot load {table}: source lacks {', '.join(missing)}")
    ordered = df.select(*[F.col(f"`{by_name[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in target.fields])
    ordered.write.insertInto(table, overwrite=True)


def refresh_environment_table(df: DataFrame, namespace: str, env: str, base: str) -> None:
    """Empty and reload ``base`` of environment ``env`` ('dev' or 'prod'; others refused).

    Columns are matched by name, case ignored; the other environment's table
    is not touched.
    """
    full_refresh(df, env_table(namespace, check_environment(env), base))


def point_table_at(spark: SparkSession, table: str, path: str) -> None:
    """Make the external ``table`` read the dataset at ``path`` (a metadata change).

    The dataset must already have the table's columns. Swapping locations
    replaces a table's contents without copying them, and readers see
    either the old or the new dataset, never a half-written one.
    """
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by position (``df`` already has the table's layout)."""
    df.write.insertInto(table, overwrite=False)
