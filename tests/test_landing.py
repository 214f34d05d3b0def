from pyspark.sql import functions as F

from fleetlake.operators.clean import possible_fraud
from fleetlake.operators.conform import conform_trip_feeds
from fleetlake.sources.feeds import GREEN, YELLOW, has_mixed_types, read_feed
from fleetlake.streaming.landing import stream_conform_trips, stream_outlier_alerts


def same_rows(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def deliver(spark, source, folder):
    """The feed in monthly files: some with other column types, an extra column, and records of an earlier file."""
    feed = spark.read.parquet(source)
    part = F.pmod(F.xxhash64("PULocationID", "DOLocationID"), F.lit(3))
    first, second, third = (feed.where(part == i) for i in range(3))
    other = second.unionByName(first.limit(50)).withColumns(
        {"VendorID": F.col("VendorID").cast("double"), "payment_type": F.col("payment_type").cast("int"), "passenger_count": F.col("passenger_count").cast("bigint")}
    )
    first.coalesce(1).write.parquet(folder)
    other.withColumn("note", F.lit("x")).coalesce(1).write.mode("append").parquet(folder)
    third.coalesce(1).write.mode("append").parquet(folder)


def test_streams_over_mixed_types_equal_the_batch_job(spark, sf_small, scratch):
    yellow, green = f"{scratch}/yellow", f"{sf_small}/green_tripdata.parquet"
    deliver(spark, f"{sf_small}/yellow_tripdata.parquet", yellow)
    assert has_mixed_types(spark, yellow) and not has_mixed_types(spark, green)
    green_files = f"{green[:-1]}[{green[-1]}]"  # a stream needs a folder or a pattern
    expected = conform_trip_feeds(read_feed(spark, YELLOW, yellow), read_feed(spark, GREEN, green))
    conformed = stream_conform_trips(spark, yellow, green_files, f"{scratch}/out", f"{scratch}/checkpoint")
    assert conformed.count() > 0 and same_rows(conformed, expected)
    again = stream_conform_trips(spark, yellow, green_files, f"{scratch}/out", f"{scratch}/checkpoint")
    assert same_rows(again, expected)
    alerts = stream_outlier_alerts(spark, yellow, green_files, f"{scratch}/alerts", f"{scratch}/alerts-checkpoint")
    assert alerts.count() > 0 and same_rows(alerts, possible_fraud(expected))
