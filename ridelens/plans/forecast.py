"""Forecast the daily trips of every start station from one model of all stations.

Stations share the course of the year, the weekend and the growth; they
differ in how busy they are. Under this model the shared part depends on the
trips of all stations together, so it is learnt from one row per day, and a
station's own part from its number of trips alone: no station's history has
to be gathered anywhere.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.columns import is_weekend
from ridelens.operators.filters import filter_known_station
from ridelens.sources.tables import read_ride_mart

LEARN_UNTIL = dt.date(2024, 9, 30)
FORECAST_UNTIL = dt.date(2024, 12, 31)
YEAR = 365.25

# Days of average demand that a station is credited with at the average station's rate, so that
# one of few trips, or opened lately, is not taken for busy or idle too soon.
CREDITED_DAYS = 14


def _calendar(first: dt.date, last: dt.date, spark: SparkSession) -> DataFrame:
    bounds = spark.createDataFrame([(first, last)], "first date, last date")
    return bounds.select("first", F.explode(F.sequence("first", "last")).alias("ride_date"))


def shared_demand(daily: DataFrame, first: dt.date, learn_until: dt.date, until: dt.date) -> DataFrame:
    """ride_date and expected: the trips of all stations that the model expects on each day up to ``until``.

    ``daily`` has ride_date and trips up to ``learn_until``. Seasons are learnt
    from a year of days on, growth once a quarter of the year has come round
    again.
    """
    known_days = (learn_until - first).days + 1
    angle = F.dayofyear("ride_date") * (2 * math.pi / YEAR)
    features = {"weekend": is_weekend().cast("double")}
    if known_days >= YEAR:
        features |= {f"{f.__name__}{k}": f(angle * k) for f in (F.sin, F.cos) for k in (1, 2)}
    if known_days >= 1.25 * YEAR:
        features["years"] = F.datediff("ride_date", "first") / YEAR
    days = _calendar(first, until, daily.sparkSession).select("ride_date", *[c.alias(name) for name, c in features.items()])
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(days)
    learnt = rows.where(F.col("ride_date") <= F.lit(learn_until)).join(daily, "ride_date", "left").fillna(0.0, ["trips"])
    model = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="trips", predictionCol="expected", regParam=1e-6
    ).fit(learnt)
    return model.transform(rows).select("ride_date", "expected")


def forecast_station_demand(
    trips: DataFrame, learn_until: dt.date = LEARN_UNTIL, until: dt.date = FORECAST_UNTIL
) -> DataFrame:
    """Expected and actual trips of each start station on every day after ``learn_until`` up to ``until``.

    A station needs a trip to learn from; names compare exactly, trips without
    one are left out, and repeated rows count. Trips after ``learn_until`` are
    only reported.
    """
    per_day = filter_known_station(trips).groupBy("start_station_name", "ride_date").agg(F.count(F.lit(1)).alias("trips"))
    past = per_day.where(F.col("ride_date") <= F.lit(learn_until))
    daily = past.groupBy("ride_date").agg(F.sum("trips").cast("double").alias("trips"))
    first = daily.agg(F.min("ride_date")).first()[0]
    if first is None:
        return per_day.limit(0).select("start_station_name", "ride_date", F.lit(0.0).alias("forecast_trips"), F.col("trips").alias("actual_trips"))
    demand = shared_demand(daily, first, learn_until, until)
    learnt, ahead = F.col("ride_date") <= F.lit(learn_until), F.col("ride_date") > F.lit(learn_until)
    exposure, days = demand.where(learnt).agg(F.sum("expected"), F.count(F.lit(1))).first()
    credit = CREDITED_DAYS * exposure / days
    stations = past.groupBy("start_station_name").agg(F.sum("trips").alias("trips"))
    average = stations.select(F.avg("trips") / exposure).scalar()
    share = (F.col("trips") + average * credit) / (exposure + credit)
    dates = F.explode(F.sequence(F.lit(learn_until + dt.timedelta(days=1)), F.lit(until))).alias("ride_date")
    rows = stations.select("start_station_name", share.alias("share"), dates).join(demand.where(ahead), "ride_date")
    actual = per_day.where(ahead & (F.col("ride_date") <= F.lit(until)))
    return rows.join(actual, ["start_station_name", "ride_date"], "left").select(
        "start_station_name", "ride_date", (F.col("share") * F.col("expected")).alias("forecast_trips"),
        F.coalesce("trips", F.lit(0)).alias("actual_trips"))


def forecast_station_demand_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_station_demand(read_ride_mart(spark, folder))
