"""Forecast of the rides that each zone will see in each hour of a coming month.

Trips are first counted by zone, date and hour. From then on the work depends
on the number of zones and dates only, however many trips are stored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.workspace import materialize

#: Rates that a forecast is made of, each in rides per date.
RATES = ["hour_rate", "weekday_rate", "profile_rate", "recent_rate"]
RECENT_DAYS = 28


def month_after(month: date) -> date:
    """First day of the following month."""
    return (month.replace(day=28) + timedelta(days=4)).replace(day=1)


def hourly_rides(fact: DataFrame, first_day: date, end: date) -> DataFrame:
    """Rides by pickup zone, date and hour, from ``first_day`` up to, but without, ``end``."""
    day = F.to_date("pickup_datetime")
    kept = fact.where((day >= F.lit(first_day)) & (day < F.lit(end)) & F.col("pulocationid").isNotNull())
    keys = [F.col("pulocationid").cast("int").alias("locationid"), day.alias("pickup_date"), F.hour("pickup_datetime").alias("hour")]
    return kept.groupBy(*keys).agg(F.count("*").alias("rides"))


def _zone_hours(zones: DataFrame, month: date) -> DataFrame:
    """Every zone, date and hour of a month."""
    dates = F.sequence(F.lit(month), F.lit(month_after(month) - timedelta(days=1)))
    ids = zones.select(F.col("locationid").cast("int").alias("locationid")).where("locationid IS NOT NULL").distinct()
    return ids.withColumn("pickup_date", F.explode(dates)).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def _with_rates(rides: DataFrame, zones: DataFrame, first_day: date, month: date) -> DataFrame:
    """Zone hours of ``month`` with their rides and with the rates known when the month begins.

    ``hour_rate`` is the zone's own mean for the hour, ``recent_rate`` the same
    over the last weeks, ``weekday_rate`` its mean for the hour on that weekday.
    ``profile_rate`` spreads the zone's daily mean over the hours as all zones
    together do on that weekday, which says more where rides are few.
    """
    n_days = (month - first_day).days
    recent_days = min(n_days, RECENT_DAYS)
    weekdays = [sum((first_day + timedelta(days=i)).weekday() == w for i in range(n_days)) for w in range(7)]
    dates_of_weekday = F.element_at(F.array(*map(F.lit, weekdays)), F.col("weekday") + 1)
    past = rides.where(F.col("pickup_date") < F.lit(month)).withColumn("weekday", F.weekday("pickup_date"))
    recent: Column = F.when(F.col("pickup_date") >= F.lit(month - timedelta(days=recent_days)), F.col("rides"))
    by_hour = past.groupBy("locationid", "hour").agg((F.sum("rides") / n_days).alias("hour_rate"), (F.sum(recent) / recent_days).alias("recent_rate"))
    by_weekday = past.groupBy("locationid", "weekday", "hour").agg(F.sum("rides").alias("weekday_rides"))
    by_zone = past.groupBy("locationid").agg(F.sum("rides").alias("zone_rides"))
    profile = past.groupBy("weekday", "hour").agg(F.sum("rides").alias("profile_rides"))
    total = past.agg(F.sum("rides")).scalar()
    joined = (
        _zone_hours(zones, month)
        .withColumn("weekday", F.weekday("pickup_date"))
        .join(rides, ["locationid", "pickup_date", "hour"], "left")
        .join(by_hour, ["locationid", "hour"], "left")
        .join(by_weekday, ["locationid", "weekday", "hour"], "left")
        .join(by_zone, "locationid", "left")
        .join(profile, ["weekday", "hour"], "left")
    )
    rates = {
        "hour_rate": F.col("hour_rate"),
        "weekday_rate": F.try_divide("weekday_rides", dates_of_weekday),
        "profile_rate": F.try_divide(F.col("zone_rides") * F.col("profile_rides"), total * dates_of_weekday),
        "recent_rate": F.col("recent_rate"),
    }
    known = [F.coalesce(rate.cast("double"), F.lit(0.0)).alias(name) for name, rate in rates.items()]
    return joined.select("locationid", "pickup_date", "hour", F.coalesce("rides", F.lit(0)).cast("long").alias("rides"), *known)


def forecast_zone_demand(fact: DataFrame, zones: DataFrame, first_day: date, month: date) -> DataFrame:
    """Forecast the rides of each zone, date and hour of ``month`` from trips since ``first_day``.

    A linear regression learns how far to trust each of ``RATES``: it is fitted
    on the month before, with rates from the trips before that month. The
    forecast applies these weights to the rates from all trips before
    ``month``, so later trips have no influence on ``predicted_rides``;
    they only show in ``actual_rides``. There is a row for every zone of
    ``zones``, date and hour; trips elsewhere are left out. Without any past
    trip the forecast is 0. There must be at least one full month between
    ``first_day`` and the month before ``month``.
    """
    month_before = (month - timedelta(days=1)).replace(day=1)
    if first_day >= month_before:
        raise ValueError("a forecast needs trips from before the month that it learns from")
    rides = materialize(hourly_rides(fact, first_day, month_after(month)), "hourly-rides")
    learned_from = materialize(_with_rates(rides, zones, first_day, month_before), "demand-rates")
    predicted = F.lit(0.0)
    if not learned_from.isEmpty():
        rows = VectorAssembler(inputCols=RATES, outputCol="rates").transform(learned_from)
        model = LinearRegression(featuresCol="rates", labelCol="rides", fitIntercept=False, regParam=1e-4, solver="normal").fit(rows)
        for name, weight in zip(RATES, model.coefficients.toArray().tolist(), strict=True):
            predicted = predicted + F.col(name) * weight
    return _with_rates(rides, zones, first_day, month).select(
        "locationid", "pickup_date", "hour", F.col("rides").alias("actual_rides"), F.greatest(predicted, F.lit(0.0)).alias("predicted_rides")
    )
