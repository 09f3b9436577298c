"""Answer saved requests as the dashboard stood when each was saved.

Every load replaces the rows of the delivered file, so past states of the mart
differ only in which version of each file counts. The daily rollup is therefore
kept per file version, with the first state that shows it and the first that no
longer does, and no past mart is ever built. States are numbered by delivery
moments: 0 is the mart before the first one.

An answer holds until a delivery touches a day of its range. The first request
with a selection after such a delivery is computed and stored; later ones take
its stored answer.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.operators import measures
from ridelens.plans import requests, rollup, staging
from ridelens.plans.load_jobs import fresh_work_folder
from ridelens.schema import ROLLUP_COLUMNS, ROLLUP_KEYS
from ridelens.sources.tables import read_panel_requests, read_ride_landing, read_ride_mart

DELIVERY = ("source_file", "file_modified_at")
RANGE = ("start_date", "end_date")


def delivery_states(raw: DataFrame) -> DataFrame:
    """(source_file, file_modified_at, since, until) of every delivery, with until NULL for the current ones.

    One row per delivered file version; deliveries of one moment share a state.
    """
    each = raw.select(*DELIVERY).distinct().withColumn("since", F.dense_rank().over(Window.orderBy("file_modified_at")))
    return each.withColumn("until", F.lead("since").over(Window.partitionBy("source_file").orderBy("since")))


def versioned_rollup(mart: DataFrame, raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The daily rollup of every version of every file: rollup columns, since and until.

    The rows already in the mart count from state 0 until their file's first delivery.
    """
    def counted(trips: DataFrame, *version: str) -> DataFrame:
        return trips.groupBy(*version, *ROLLUP_KEYS).agg(
            F.count(F.lit(1)).alias("trips"), F.sum("ride_duration_sec").alias("duration_sum"),
            F.count("ride_duration_sec").alias("duration_count"))

    replaced = deliveries.groupBy("source_file").agg(F.min("since").alias("until"))
    loaded = counted(mart, "source_file").join(replaced, "source_file", "left").withColumn("since", F.lit(0))
    facts = staging.fact_rows(staging.staged_rows(raw), ("file_modified_at",))
    delivered = counted(facts, *DELIVERY).join(deliveries, list(DELIVERY))
    columns = [*ROLLUP_COLUMNS, "since", "until"]
    return loaded.select(*columns).unionByName(delivered.select(*columns))


def touching_states(versions: DataFrame, asked: DataFrame) -> DataFrame:
    """Per date range, the ``states`` whose deliveries replaced or added a row on one of its days.

    For every state the calendar up to its last touched day tells the next
    touched day, so a range looks up one row per state and no range is joined
    by comparison.
    """
    moments = F.array_compact(F.array(F.when(F.col("since") > 0, F.col("since")), F.col("until")))
    touched = versions.select("ride_date", F.explode(moments).alias("state")).distinct()
    first = touched.select(F.min("ride_date")).scalar()
    previous = F.lag("ride_date").over(Window.partitionBy("state").orderBy("ride_date"))
    spans = touched.select("state", F.col("ride_date").alias("touched"), F.coalesce(F.date_add(previous, 1), first).alias("from"))
    following = spans.select("state", "touched", F.explode(F.sequence("from", "touched")).alias("day"))
    ranges = asked.select(*RANGE).distinct().withColumn("day", F.greatest("start_date", first))
    return ranges.join(following, "day").where("touched <= end_date").groupBy(*RANGE).agg(F.collect_set("state").alias("states"))


def with_answering_request(saved: DataFrame, versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Served requests with their ``state`` and ``answered_by``, the request whose computed answer they get."""
    # One moment per delivery, so the list is as short as the list of delivered files.
    moments = deliveries.select(F.collect_set("file_modified_at")).scalar()
    served = saved.where("start_date <= end_date").withColumn("moments", moments).withColumn(
        "state", F.size(F.filter("moments", lambda m: m <= F.col("requested_at"))))
    reached = F.filter("states", lambda s: s <= F.col("state"))
    valid_since = F.coalesce(F.array_max(reached), F.lit(0))
    keyed = served.join(touching_states(versions, served), list(RANGE), "left").withColumn(
        "answer", F.to_json(F.struct(*RANGE, "rider_types", "bike_types", valid_since.alias("valid_since"))))
    first = keyed.groupBy("answer").agg(F.min(F.struct("requested_at", "request_id")).alias("first"))
    return keyed.join(first, "answer").select(*saved.columns, "state", F.col("first.request_id").alias("answered_by"))


def answers_at_states(versions: DataFrame, asked: DataFrame) -> DataFrame:
    """Headline figures of each request of ``asked`` on the mart at its ``state``."""
    last_state = asked.select(F.max("state")).scalar()
    until = F.least(F.coalesce(F.col("until") - 1, last_state), last_state)
    shown = F.when(F.col("since") <= until, F.sequence("since", until))
    at_state = versions.select(*ROLLUP_COLUMNS, F.explode(shown).alias("mart_state"))
    daily = rollup.rollup_measures(at_state, "mart_state")
    last_day = requests.last_trip_day(versions)
    totals = requests.running_totals(
        daily.groupBy("mart_state", *ROLLUP_KEYS).agg(*[F.sum(m).alias(m) for m in measures.MEASURES]),
        ["mart_state", *requests.CATEGORY_KEYS], measures.MEASURES, last_day)
    ranges = asked.select("request_id", "rider_types", "bike_types", "state", F.col("start_date").alias("range_start"), F.col("end_date").alias("range_end"))
    same_state: Column = F.col("mart_state") == F.col("state")
    by_bike = requests.range_sums(
        totals, ranges, ["request_id"], ["rideable_type"], measures.MEASURES, last_day, same_state & requests.selection(asked))
    return requests.headline_rows(asked, by_bike).drop("weekend_trips")


def requests_as_saved(spark: SparkSession, mart: DataFrame, raw: DataFrame, saved: DataFrame, location: str) -> DataFrame:
    """Headline figures of every served request on the mart at its requested_at.

    File versions, the answering requests and the computed answers are stored
    under ``location``; every request reads its answer from there.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(posixpath.join(location, name))
        return spark.read.parquet(posixpath.join(location, name))

    deliveries = stored(delivery_states(raw), "deliveries")
    versions = stored(versioned_rollup(mart, raw, deliveries), "versions")
    answered = stored(with_answering_request(saved, versions, deliveries), "requests")
    answers = stored(answers_at_states(versions, answered.where("request_id = answered_by")), "answers")
    return answered.select("request_id", "answered_by").join(answers.withColumnRenamed("request_id", "answered_by"), "answered_by").select(
        "request_id", *answers.withColumnRenamed("request_id", "answered_by").columns)


def requests_as_saved_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return requests_as_saved(
        spark, read_ride_mart(spark, folder), read_ride_landing(spark, folder), read_panel_requests(spark, folder),
        fresh_work_folder(spark, "as-saved"))
