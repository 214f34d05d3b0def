"""Column expressions on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake import functions as tf
from tests.rows import ts


def _one(spark, col, value, type_="timestamp_ntz"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(col(F.col("x")).alias("r")).first()["r"]


def test_time_of_day_boundaries(spark):
    cases = {
        "2024-01-10 00:00:00": "Morning",
        "2024-01-10 11:59:59": "Morning",
        "2024-01-10 12:00:00": "Afternoon",
        "2024-01-10 17:59:59": "Afternoon",
        "2024-01-10 18:00:00": "Evening",
        "2024-01-10 23:59:59": "Evening",
    }
    for text, want in cases.items():
        assert _one(spark, tf.time_of_day, ts(text)) == want


def test_time_of_day_null_is_evening(spark):
    assert _one(spark, tf.time_of_day, None) == "Evening"


def test_clock_strings(spark):
    assert _one(spark, tf.clock_hour, ts("2024-01-10 07:05:09")) == "07"
    assert _one(spark, tf.clock_time, ts("2024-01-10 07:05:09")) == "07:05:09"


def test_clock_fields_ignore_session_zone_on_clock_change(spark):
    # 02:30 does not exist in New York on 2024-03-10; the wall-clock hour stays 2.
    assert _one(spark, tf.clock_hour, ts("2024-03-10 02:30:00")) == "02"


def test_duration_across_clock_change_is_wall_clock(spark):
    df = spark.createDataFrame(
        [(ts("2024-03-10 01:50:00"), ts("2024-03-10 03:10:00"))], "p timestamp_ntz, d timestamp_ntz"
    )
    assert df.select(tf.trip_duration("p", "d")).first()[0] == 80.0


def test_duration_zero_negative_and_speed(spark):
    df = spark.createDataFrame(
        [
            (ts("2024-01-10 08:00:00"), ts("2024-01-10 08:00:00"), 3.0),
            (ts("2024-01-10 08:00:00"), ts("2024-01-10 07:58:00"), 1.0),
            (ts("2024-01-10 08:00:00"), ts("2024-01-10 08:30:00"), None),
        ],
        "p timestamp_ntz, d timestamp_ntz, dist double",
    )
    out = df.select(
        tf.trip_duration("p", "d").alias("m"), tf.average_speed("dist", tf.trip_duration("p", "d")).alias("s")
    ).collect()
    assert (out[0]["m"], out[0]["s"]) == (0.0, None)
    assert (out[1]["m"], out[1]["s"]) == (-2.0, -30.0)
    assert (out[2]["m"], out[2]["s"]) == (30.0, None)


def test_duration_uses_whole_seconds(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-10 08:00:00.900"), ts("2024-01-10 08:01:00.100"))], "p timestamp_ntz, d timestamp_ntz"
    )
    assert df.select(tf.trip_duration("p", "d")).first()[0] == 1.0


def test_day_names_and_weekend(spark):
    sat, sun, mon = ts("2024-01-13 10:00:00"), ts("2024-01-14 10:00:00"), ts("2024-01-15 10:00:00")
    assert [_one(spark, tf.day_of_week, d) for d in (sat, sun, mon)] == ["Sat", "Sun", "Mon"]
    assert [_one(spark, tf.is_weekend, d) for d in (sat, sun, mon)] == [True, True, False]
    legacy = [_one(spark, lambda c: tf.is_weekend(c, legacy=True), d) for d in (sat, sun, mon)]
    assert legacy == [False, False, False]
    assert _one(spark, tf.is_weekend, None) is False


def test_crash_hour_parsing(spark):
    cases = {
        "7:05": 7,
        "17:45": 17,
        "0:00": 0,
        "07:26:35": 7,
        "23:59:59": 23,
        " 7:05 ": 7,
        "\t9:15\n": 9,
        "24:10": None,
        "12:61": None,
        "12:30:60": None,
        "9.30": None,
        "unknown": None,
        "": None,
        "7:5": None,
        "123:00": None,
        "time not recorded: 7:05 maybe": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["h"] for r in df.select("t", tf.crash_hour("t").alias("h")).collect()}
    assert got == cases


def test_airport_label(spark):
    df = spark.createDataFrame([(1,), (132,), (138,), (2,), (None,)], "id int")
    got = [r[0] for r in df.select(tf.airport_label("id")).collect()]
    assert got == ["Newark Airport (EWR)", "JFK Airport (JFK)", "LaGuardia Airport (LGA)", None, None]


def test_crash_hour_matches_a_plain_parser(spark):
    import random
    import re

    def parse(text):
        if text is None:
            return None
        m = re.fullmatch(r"\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*", text)
        if not m:
            return None
        h, mi, se = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
        return h if h <= 23 and mi <= 59 and se <= 59 else None

    rng = random.Random(5)
    pieces = ["", " ", "0", "7", "9", "12", "23", "24", "99", ":", "00", "05", "59", "60", ".", "a", "\t"]
    samples = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(600)]
    samples += [None, "7:05", " 7:05 ", "07:26:35", "23:59:59", "24:00", "12:61", "9.30"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(tf.crash_hour("t")).collect()]
    assert got == [parse(s) for s in samples]
