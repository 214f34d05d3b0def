"""Loads of overlapping delivery files with differing column types."""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.conform import conform_yellow
from fleetlake.plans import deliveries
from fleetlake.plans.deliveries import load_deliveries, read_deliveries
from fleetlake.plans.etl import read_conformed
from fleetlake.sources.feeds import GREEN, YELLOW, MissingFeedColumns
from tests.rows import green_df, green_row, yellow_df, yellow_row


def write(df, path, **types):
    df.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()}).write.parquet(path)
    return path


def records(loads):
    return [tuple(r)[2:] for r in loads.orderBy("file").collect()]


def test_records_are_loaded_once_across_files_and_loads(spark, scratch):
    january = [yellow_row("2024-01-10 08:00:00"), yellow_row("2024-01-31 23:59:59", passengers=None), yellow_row("2024-02-01 00:10:00"), yellow_row("2024-01-10 08:00:00")]
    february = [yellow_row("2024-02-01 00:10:00"), yellow_row("2024-02-03 09:00:00"), yellow_row("2024-02-01 00:10:00", fare=11.0)]
    first = write(yellow_df(spark, january), f"{scratch}/a", passenger_count="bigint", payment_type="bigint")
    second = write(yellow_df(spark, february), f"{scratch}/b c=1", passenger_count="double", payment_type="double")
    layer = f"{scratch}/layer"
    assert records(load_deliveries(spark, YELLOW, [first, second], layer)) == [(4, 3, 1), (3, 2, 1)]
    whole = yellow_df(spark, january + february)
    expected = sorted(map(repr, conform_yellow(whole).collect()))
    assert sorted(map(repr, read_conformed(spark, layer).collect())) == expected
    # A second load adds nothing, and a late file only what is new.
    assert records(load_deliveries(spark, YELLOW, [second, first], layer)) == [(4, 0, 4), (3, 0, 3)]
    late = write(yellow_df(spark, [january[1], yellow_row("2024-01-05 10:00:00")]), f"{scratch}/c", passenger_count="float")
    assert records(load_deliveries(spark, YELLOW, [late], layer)) == [(2, 1, 1)]
    assert read_conformed(spark, layer).count() == len(expected) + 1


def test_feeds_are_told_apart(spark, scratch):
    layer = f"{scratch}/layer"
    load_deliveries(spark, YELLOW, [write(yellow_df(spark, [yellow_row()]), f"{scratch}/y")], layer)
    green = write(green_df(spark, [green_row(), green_row()]), f"{scratch}/g")
    assert records(load_deliveries(spark, GREEN, [green], layer)) == [(2, 1, 1)]
    assert read_conformed(spark, layer).count() == 2


def test_a_file_without_a_required_column_is_refused(spark, scratch):
    good = write(yellow_df(spark, [yellow_row()]), f"{scratch}/good")
    bad = write(yellow_df(spark, [yellow_row()]).drop("fare_amount"), f"{scratch}/bad")
    with pytest.raises(MissingFeedColumns, match="fare_amount"):
        load_deliveries(spark, YELLOW, [good, bad], f"{scratch}/layer")
    assert records(load_deliveries(spark, YELLOW, [good], f"{scratch}/layer")) == [(1, 1, 0)]
    assert load_deliveries(spark, YELLOW, [], f"{scratch}/layer").count() == 0


def test_a_delivery_is_not_gathered_in_one_task(spark, scratch):
    files = [write(yellow_df(spark, [yellow_row()]), f"{scratch}/{name}") for name in "ab"]
    read = read_deliveries(spark, YELLOW, files)
    assert "Exchange hashpartitioning" not in read._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.delivery for r in read.collect()) == [0, 1]


def test_records_are_compared_only_with_months_that_the_layer_has_of_the_feed(spark, scratch, monkeypatch):
    steps, materialize = [], deliveries.materialize
    monkeypatch.setattr(deliveries, "materialize", lambda rows, label: steps.append(label) or materialize(rows, label))
    layer, odd = f"{scratch}/layer", green_row("2024-01-10 08:00:00", passengers=None)
    loads = [
        (YELLOW, yellow_df(spark, [yellow_row("2024-01-10 08:00:00")]), (1, 1, 0), 1),
        (GREEN, green_df(spark, [odd, odd]), (2, 1, 1), 1),  # the layer has January, but not of this feed
        (GREEN, green_df(spark, [green_row("2024-02-10 08:00:00")] * 2), (2, 1, 1), 1),
        (GREEN, green_df(spark, [odd, green_row("2024-02-11 08:00:00")]), (2, 1, 1), 2),
        (GREEN, green_df(spark, []), (0, 0, 0), 1),
    ]
    for number, (spec, rows, expected, written) in enumerate(loads):
        steps.clear()
        assert records(load_deliveries(spark, spec, [write(rows, f"{scratch}/{number}")], layer)) == [expected]
        assert len(steps) == written
    assert read_conformed(spark, layer).count() == 4
