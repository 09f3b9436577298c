"""Stored answers of saved filter requests, brought up to date after a load.

Answers are kept in generations: the first holds every request, each refresh
adds one with the answers it computed anew. The latest generation of a
request counts, so a refresh writes what it computed and touches nothing
else, and one that was stopped is simply run again.

A load leaves an answer valid unless it changed a day of the request's date
range. Days and ranges are not joined by comparison: for every day up to the
last changed one, the next changed day is known, and a request looks up the
one that follows its start.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.plans import load, requests, rollup
from ridelens.plans.load_jobs import fresh_work_folder, mart_copy
from ridelens.sources.tables import read_panel_requests, read_ride_landing

ANSWER_COLUMNS = (
    "request_id", "trips", "avg_duration_sec", "member_share", "electric_share", "top_bike_type", "top_bike_trips",
)


def store_answers(daily: DataFrame, panel_requests: DataFrame, location: str, generation: int = 0) -> None:
    """Answer the valid ones of ``panel_requests`` from a daily rollup and add them as one generation."""
    answers = requests.once_per_selection(requests.kpi_summary_per_request, daily, panel_requests)
    answers.select(*ANSWER_COLUMNS).write.mode("overwrite").parquet(posixpath.join(location, f"generation={generation}"))


def read_answers(spark: SparkSession, location: str) -> DataFrame:
    """The latest stored answer of every request, with its generation."""
    stored = spark.read.parquet(location)
    latest = stored.groupBy("request_id").agg(F.max("generation").alias("generation"))
    return stored.join(latest, ["request_id", "generation"]).select(*ANSWER_COLUMNS, "generation")


def with_stale_flag(served: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Add ``stale``: whether one of ``changed_days`` (ride_date) lies from start_date to end_date.

    The changed days and the calendar between them are few rows, whatever the
    number of trips or requests.
    """
    previous = F.lag("ride_date").over(Window.orderBy("ride_date"))
    spans = changed_days.select("ride_date").distinct().select(F.col("ride_date").alias("changed"), previous.alias("previous"))
    since = F.coalesce(F.date_add("previous", 1), F.col("changed"))
    following = spans.select("changed", F.explode(F.sequence(since, F.col("changed"))).alias("day"))
    first = changed_days.select(F.min("ride_date")).scalar()
    asked = served.withColumn("day", F.greatest(F.col("start_date"), first))
    stale = F.coalesce(F.col("changed") <= F.col("end_date"), F.lit(False)).alias("stale")
    return asked.join(following, "day", "left").select(*served.columns, stale)


def refresh_answers(
    spark: SparkSession, location: str, daily: DataFrame, panel_requests: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Compute the stale answers anew from the rollup ``daily`` and report every served request.

    Returns request_id, stale, trips_before and trips_after.
    """
    served = panel_requests.where(F.col("start_date") <= F.col("end_date"))
    flags = with_stale_flag(served, changed_days)
    before = read_answers(spark, location)
    generation = spark.read.parquet(location).agg(F.max("generation")).first()[0]
    store_answers(daily, flags.where("stale").drop("stale"), location, generation + 1)
    renewed = spark.read.parquet(posixpath.join(location, f"generation={generation + 1}"))
    return (
        flags.select("request_id", "stale")
        .join(before.where(F.col("generation") <= generation).select("request_id", F.col("trips").alias("trips_before")), "request_id")
        .join(renewed.select("request_id", F.col("trips").alias("renewed")), "request_id", "left")
        .select("request_id", "stale", "trips_before", F.coalesce("renewed", "trips_before").alias("trips_after"))
    )


def refresh_requests_after_load_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the new deliveries and renew the stored answers whose days they changed."""
    work = fresh_work_folder(spark, "answers")
    answers, daily = posixpath.join(work, "answers"), posixpath.join(work, "rollup")
    mart_location = mart_copy(spark, folder, work)
    saved = read_panel_requests(spark, folder)
    rollup.store_rollup(rollup.daily_rollup(load.read_partitioned_mart(spark, mart_location)), daily)
    store_answers(rollup.read_rollup(spark, daily), saved, answers)
    result = load.merge_deliveries(spark, mart_location, read_ride_landing(spark, folder), work)
    rollup.refresh_rollup(spark, daily, load.read_partitioned_mart(spark, mart_location), result)
    return refresh_answers(spark, answers, rollup.read_rollup(spark, daily), saved, result.changed_days)
