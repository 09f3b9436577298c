"""How many bikes and docks the trips need: sweeps over the starts and ends of trips.

A running count over all moments is split into hours. Each hour is summed up
and swept by itself; what it starts from is the sum of the hours before it.
Only hours, a number bounded by the calendar, are added up one after the
other, so neither a busy day nor a busy station has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.sources.tables import read_ride_mart

EARLIER = (Window.unboundedPreceding, -1)


def _in_hours(events: DataFrame) -> DataFrame:
    return events.select("*", F.col("moment").cast("date").alias("day"), F.hour("moment").alias("hour"))


def _total(value: str) -> Column:
    return F.sum(value).cast("long")


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per day, the most trips under way at once (peak_trips) and the first moment of the day with as many (peak_at).

    A trip is under way from its start until just before its end; one that
    does not end after its start never is, and repeated rows count as separate
    trips. Days that a long trip merely spans have a row too.
    """
    real = trips.where(F.col("ended_at") > F.col("started_at"))
    ends = F.array(*[F.struct(F.col(c).alias("moment"), F.lit(n).alias("change")) for c, n in (("started_at", 1), ("ended_at", -1))])
    events = real.select(F.inline(ends))
    # Every midnight is a moment of its own: what holds then opens the day.
    calendar = events.agg(F.min("moment").cast("date").alias("first"), F.max("moment").cast("date").alias("last"))
    midnights = calendar.where("first is not null").select(F.explode(F.sequence("first", "last").cast("array<timestamp_ntz>")).alias("moment"))
    timed = _in_hours(events.unionByName(midnights.withColumn("change", F.lit(0))))
    hours = timed.groupBy("day", "hour").agg(F.sum("change").alias("change"))
    opening = hours.select(
        "day", "hour", F.coalesce(F.sum("change").over(Window.orderBy("day", "hour").rowsBetween(*EARLIER)), F.lit(0)).alias("opening"))
    # The frame of an ordered window ends with the last row of the same moment, so all its changes count at once.
    within = F.sum("change").over(Window.partitionBy("day", "hour").orderBy("moment"))
    highest = timed.select("day", "hour", "moment", within.alias("count")).groupBy("day", "hour").agg(
        F.min(F.struct((-F.col("count")).alias("rank"), "moment")).alias("peak"))
    level = F.col("opening") - F.col("peak.rank")
    peaks = highest.join(opening, ["day", "hour"]).groupBy("day").agg(
        F.min(F.struct((-level).alias("rank"), F.col("peak.moment").alias("moment"))).alias("peak"))
    return peaks.where("peak.rank < 0").select(
        "day", (-F.col("peak.rank")).cast("long").alias("peak_trips"), F.col("peak.moment").alias("peak_at"))


def rebalancing_plan(trips: DataFrame) -> DataFrame:
    """Per station and day, the bikes and free docks needed at midnight so that neither ever runs out.

    Departures count at a trip's start station and time, arrivals at its end
    station and time; ends without a station id or time are left out, and
    repeated rows count. bikes_needed is the highest surplus of departures over
    arrivals that the day reaches, docks_needed that of arrivals over
    departures, at least 0 each. Everything at one moment counts at once.
    """
    ends = F.array(*[
        F.struct(F.col(station).alias("station_id"), F.col(at).alias("moment"), F.lit(out).alias("departure"), F.lit(1 - out).alias("arrival"))
        for station, at, out in (("start_station_id", "started_at", 1), ("end_station_id", "ended_at", 0))
    ])
    events = _in_hours(trips.select(F.inline(ends)).where("station_id is not null and moment is not null"))
    within = Window.partitionBy("station_id", "day", "hour").orderBy("moment")
    hours = events.withColumn("missing", F.sum(F.col("departure") - F.col("arrival")).over(within)).groupBy("station_id", "day", "hour").agg(
        F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals"),
        F.max("missing").alias("most"), F.min("missing").alias("least"))
    before = F.sum(F.col("departures") - F.col("arrivals")).over(Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(*EARLIER))
    running = hours.withColumn("before", F.coalesce(before, F.lit(0)))
    return running.groupBy("station_id", "day").agg(
        _total("departures").alias("departures"),
        _total("arrivals").alias("arrivals"),
        F.greatest(F.max(F.col("before") + F.col("most")), F.lit(0)).alias("bikes_needed"),
        F.greatest(-F.min(F.col("before") + F.col("least")), F.lit(0)).alias("docks_needed"),
    )


def peak_bikes_in_use_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return peak_bikes_in_use(read_ride_mart(spark, folder))


def rebalancing_plan_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rebalancing_plan(read_ride_mart(spark, folder))
