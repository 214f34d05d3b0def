"""Layer jobs, catalog loads and streaming restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.clean import clean_trips, possible_fraud
from fleetlake.operators.conform import conform_trip_feeds
from fleetlake.plans import etl
from fleetlake.plans.pricing_export import export_collision_pricing, read_price_csv
from fleetlake.operators.pricing import collision_pricing
from fleetlake.schemas import SUBWAY_SCHEMA, TRIP_COLUMN_NAMES
from fleetlake.sources.catalog import bind_by_name, bind_by_position, env_table, FACT_TABLE, OUTLIER_TABLE
from fleetlake.sources.tables import TripTables
from fleetlake.streaming import collisions as collision_streams
from tests.rows import green_df, green_row, yellow_df, yellow_row


def _rows(df):
    def key(row):
        return tuple((v is not None, v if v is not None else 0) for v in row)

    return sorted((tuple(r) for r in df.select(*df.columns).collect()), key=key)


def test_full_refresh_environments(spark, sf_small, scratch):
    t = TripTables(spark, sf_small)
    with pytest.raises(ValueError):
        etl.run_trip_etl(spark, t.yellow(), t.green(), scratch, "etl_ns", "test")
    dev = etl.run_trip_etl(spark, t.yellow(), t.green(), scratch, "etl_ns", "dev")
    first = _rows(dev)
    assert not spark.catalog.tableExists(env_table("etl_ns", "prod", FACT_TABLE))
    assert not os.path.exists(f"{scratch}/prod")
    expected = _rows(clean_trips(conform_trip_feeds(t.yellow(), t.green())))
    assert len(first) == len(expected)
    location = spark.sql("DESCRIBE TABLE EXTENDED etl_ns.dev_fact_green_yellow").where("col_name = 'Location'")
    again = _rows(etl.run_trip_etl(spark, t.yellow(), t.green(), scratch, "etl_ns", "dev"))
    assert again == first
    moved = spark.sql("DESCRIBE TABLE EXTENDED etl_ns.dev_fact_green_yellow").where("col_name = 'Location'")
    assert location.first()["data_type"] != moved.first()["data_type"]
    outliers = spark.table(env_table("etl_ns", "dev", OUTLIER_TABLE))
    assert outliers.count() == possible_fraud(conform_trip_feeds(t.yellow(), t.green())).count()


def test_refresh_months_law_and_untouched_partitions(spark, sf_small, scratch):
    t = TripTables(spark, sf_small)
    path = f"{scratch}/conformed"
    etl.build_conformed_layer(t.yellow(), t.green(), path)
    before = _rows(etl.read_conformed(spark, path))
    untouched = f"{path}/year=2023/month=9/taxi_type=yellow"
    stamp = sorted((f, os.path.getmtime(os.path.join(untouched, f))) for f in os.listdir(untouched))
    etl.refresh_conformed_months(t.yellow(), t.green(), path, [(2023, 12), (2024, 2)])
    assert _rows(etl.read_conformed(spark, path)) == before
    assert sorted((f, os.path.getmtime(os.path.join(untouched, f))) for f in os.listdir(untouched)) == stamp


def test_read_conformed_months_prunes_partitions(spark, sf_small, scratch):
    t = TripTables(spark, sf_small)
    path = f"{scratch}/conformed"
    etl.build_conformed_layer(t.yellow(), t.green(), path)
    picked = etl.read_conformed(spark, path, years=[2024], months=[1, 2])
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    conformed = conform_trip_feeds(t.yellow(), t.green())
    want = conformed.where((F.col("year") == 2024) & F.col("month").isin(1, 2))
    assert _rows(picked) == _rows(want.select(*TRIP_COLUMN_NAMES))
    assert etl.read_conformed(spark, path, years=[]).count() == 0


def test_bind_by_name_rejects_and_keeps_text(spark):
    # Made-up collision rows for the test: one with a zip code that is not a number.
    src = spark.createDataFrame(
        [("2024-01-10", " 7:05 ", "BRONX", "10451", "40.1", "-73.9", "1", "extra"),
         ("2024-01-10", "7:05", "BRONX", "not-a-zip", "40.1", "-73.9", "2", "extra"),
         ("2024-01-10", "7:05", "BRONX", "10451", "40.1", "-73.9", "1", "extra")],
        "`CRASH DATE` string, `CRASH TIME` string, BOROUGH string, ZIP_CODE string, LATITUDE string, "
        "longitude string, COLLISION_ID string, ignored string",
    )
    from fleetlake.schemas import CRASH_SCHEMA

    loaded, rejected = bind_by_name(src, CRASH_SCHEMA)
    assert loaded.columns == [f.name for f in CRASH_SCHEMA.fields]
    assert loaded.count() == 2 and rejected.count() == 1
    assert {r["crash_time"] for r in loaded.collect()} == {" 7:05 ", "7:05"}


def test_bind_by_position_checks_width_and_types(spark):
    row = ["x"] * 20
    for i, v in ((4, "40.75"), (5, "-73.99"), (16, "40.7501"), (17, "-73.9902")):
        row[i] = v
    bad = list(row)
    bad[5] = "north"
    src = spark.createDataFrame([tuple(row), tuple(bad)], ", ".join(f"c{i} string" for i in range(20)))
    loaded, rejected = bind_by_position(src, SUBWAY_SCHEMA)
    assert loaded.count() == 1 and rejected.count() == 1
    with pytest.raises(ValueError):
        bind_by_position(src.drop("c19"), SUBWAY_SCHEMA)


def test_price_export_round_trip(spark, sf_small, scratch):
    crashes = TripTables(spark, sf_small).crashes()
    back = export_collision_pricing(spark, crashes, f"{scratch}/export", "price_ns", f"{scratch}/wh")
    assert _rows(back) == _rows(collision_pricing(crashes))
    header = open([os.path.join(f"{scratch}/export", f) for f in os.listdir(f"{scratch}/export")
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == "BOROUGH,HOUR,Avg Collision Count,Percent Increase"
    table = spark.table("price_ns.borough_hr_pricing")
    assert dict(table.dtypes)["avg_collision_count"] == "int"
    assert table.count() == back.count()
    assert read_price_csv(spark, f"{scratch}/export").count() == back.count()


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``folder``, one file at a time."""
    rows = df.collect()
    size = -(-len(rows) // parts)
    spark = df.sparkSession
    names = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        out = f"{folder}-part{i}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(out)
        names.append(out)
    return names


def _land(files, landing, upto):
    """Move the first ``upto`` written parts into the landing folder (copying file contents)."""
    os.makedirs(landing, exist_ok=True)
    for i, d in enumerate(files[:upto]):
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"part{i}-{f}")
                if not os.path.exists(target):
                    with open(os.path.join(d, f), "rb") as src, open(target, "wb") as dst:
                        dst.write(src.read())


def test_stream_collision_counts_restart(spark, sf_small, scratch):
    crashes = TripTables(spark, sf_small).crashes()
    files = _split_into_files(crashes, f"{scratch}/src/c", 3)
    landing, out, ckpt = f"{scratch}/land/c", f"{scratch}/prices", f"{scratch}/ckpt"
    for upto in (1, 3):
        _land(files, landing, upto)
        stream = spark.readStream.schema(crashes.schema).parquet(landing)
        collision_streams.start_collision_stream(stream, out, ckpt).awaitTermination()
    assert _rows(spark.read.parquet(out)) == _rows(collision_pricing(crashes))


def test_csv_rejects_bad_number_extra_and_missing_fields(spark, scratch):
    from fleetlake.schemas import PRICE_TABLE_SCHEMA
    from fleetlake.sources.catalog import bind_csv_by_position, read_csv_fields

    path = f"{scratch}/prices.csv"
    with open(path, "w") as f:
        f.write("BOROUGH,HOUR,Avg Collision Count,Percent Increase\n")
        f.write("BRONX,7,313,0.66\n")
        f.write('"STATEN, ISLAND",8,2,0.01\n')
        f.write("QUEENS,seven,3,0.01\n")
        f.write("QUEENS,9,3,0.01,extra\n")
        f.write("QUEENS,10,3\n")
    loaded, rejected = bind_csv_by_position(read_csv_fields(spark, path, 4), PRICE_TABLE_SCHEMA)
    assert sorted(tuple(r) for r in loaded.collect()) == [("BRONX", 7, 313, 0.66), ("STATEN, ISLAND", 8, 2, 0.01)]
    assert rejected.count() == 3
    assert loaded.select("borough").count() == 2
    assert rejected.select("hour").count() == 3


def test_subway_csv_load_keeps_quotes_and_commas(spark, scratch):
    from fleetlake.plans.loads import load_subway_entrances_csv

    path = f"{scratch}/subway.csv"
    good = ['IRT', 'Lenox', 'Manhattan', '"110th St, ""Central Park North"""', "40.799075", "-73.951822"]
    good += ['"2,3"', "Stair", "YES", "", "YES", "FULL", "", "Lenox Ave", "110th St", "NW", "40.7991", "-73.9519",
             "POINT (-73.9519 40.7991)", "POINT (-73.951822 40.799075)"]
    short = good[:19]
    with open(path, "w") as f:
        f.write(",".join(f"h{i}" for i in range(20)) + "\n")
        f.write(",".join(good) + "\n")
        f.write(",".join(short) + "\n")
    table = load_subway_entrances_csv(spark, path, "subway_ns", f"{scratch}/wh", f"{scratch}/rej")
    rows = table.collect()
    assert len(rows) == 1
    assert rows[0]["station_name"] == '110th St, "Central Park North"'
    assert spark.read.parquet(f"{scratch}/rej").count() == 1


def test_collision_csv_with_spaced_headers_loads_by_name(spark, scratch):
    from fleetlake.schemas import CRASH_SCHEMA
    from fleetlake.sources.catalog import create_namespace, create_table, load_by_name
    from fleetlake.sources.tables import scan_csv_inferred, scan_csv_text

    path = f"{scratch}/crashes.csv"
    with open(path, "w") as f:
        f.write("CRASH DATE,CRASH TIME,BOROUGH,ZIP CODE,LATITUDE,LONGITUDE,COLLISION_ID,NUMBER OF PERSONS INJURED\n")
        f.write("2024-01-10,7:05,BRONX,10451,40.8,-73.9,4601212,0\n")
        f.write("2024-01-10,17:45,,,,,4601213,1\n")
    create_namespace(spark, "crash_ns", f"{scratch}/wh/crash_ns.db")
    create_table(spark, "crash_ns.crash_data", CRASH_SCHEMA, f"{scratch}/wh/crash_ns.db/crash_data")
    assert dict(scan_csv_inferred(spark, path).dtypes)["COLLISION_ID"] == "int"
    rejected = load_by_name(scan_csv_text(spark, path), "crash_ns.crash_data")
    assert rejected.count() == 0
    rows = sorted(spark.table("crash_ns.crash_data").collect(), key=lambda r: r["collision_id"])
    assert [str(r["collision_id"]) for r in rows] == ["4601212", "4601213"]
    assert rows[0]["crash_time"] == "7:05" and rows[1]["borough"] is None


def test_refresh_replaces_only_the_refreshed_months(spark, scratch):
    path = f"{scratch}/conformed"
    old_y = yellow_df(spark, [yellow_row(pickup="2024-01-10 08:00:00"), yellow_row(pickup="2024-02-10 08:00:00")])
    old_g = green_df(spark, [green_row(pickup="2024-02-11 08:00:00")])
    etl.build_conformed_layer(old_y, old_g, path)
    # The feeds are redelivered: February gains a yellow repeat and a new trip, January changes too.
    new_y = yellow_df(spark, [yellow_row(pickup="2024-01-10 09:00:00"), yellow_row(pickup="2024-02-10 08:00:00"),
                              yellow_row(pickup="2024-02-10 08:00:00"), yellow_row(pickup="2024-02-12 08:00:00")])
    new_g = green_df(spark, [])
    etl.refresh_conformed_months(new_y, new_g, path, [(2024, 2)])
    layer = etl.read_conformed(spark, path)
    got = sorted((r["taxi_type"], str(r["pickup_datetime"])) for r in layer.collect())
    assert got == [
        ("green", "2024-02-11 08:00:00"),
        ("yellow", "2024-01-10 08:00:00"),
        ("yellow", "2024-02-10 08:00:00"),
        ("yellow", "2024-02-12 08:00:00"),
    ]


def test_conform_job_stops_before_writing_when_a_column_is_missing(spark, scratch):
    from fleetlake.sources.feeds import MissingFeedColumns

    y = yellow_df(spark, [yellow_row()]).drop("congestion_surcharge")
    with pytest.raises(MissingFeedColumns):
        etl.build_conformed_layer(y, green_df(spark, [green_row()]), f"{scratch}/conformed")
    assert not os.path.exists(f"{scratch}/conformed")


def test_environment_table_refresh_matches_names_and_refuses_others(spark, scratch):
    from fleetlake.sources.catalog import create_tables, refresh_environment_table

    create_tables(spark, "env_ns", f"{scratch}/wh")
    conformed = conform_trip_feeds(yellow_df(spark, [yellow_row()]), green_df(spark, []))
    shouting = conformed.toDF(*[c.upper() for c in conformed.columns])
    refresh_environment_table(shouting, "env_ns", "dev", "fact_green_yellow")
    assert spark.table("env_ns.dev_fact_green_yellow").count() == 1
    assert spark.table("env_ns.fact_green_yellow").count() == 0
    with pytest.raises(ValueError):
        refresh_environment_table(conformed, "env_ns", "qa", "fact_green_yellow")


def test_transformed_layers_from_one_pass_and_empty_outliers(spark, scratch):
    rows = [yellow_row(distance=d, pu=100 + i) for i, d in enumerate([0.0, 2.0, 4.0])]
    conformed_in = yellow_df(spark, rows)
    layers = etl.TripLayers(f"{scratch}/env", run="r1")
    etl.build_conformed_layer(conformed_in, green_df(spark, []), layers.conformed)
    etl.build_transformed_layers(spark, layers)
    fact = spark.read.parquet(layers.fact)
    outliers = spark.read.parquet(layers.outliers)
    assert fact.columns == TRIP_COLUMN_NAMES and outliers.columns == TRIP_COLUMN_NAMES
    assert sorted(r["trip_distance"] for r in fact.collect()) == [2.0, 3.0, 4.0]
    assert outliers.count() == 0
