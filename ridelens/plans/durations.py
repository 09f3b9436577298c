"""Quantiles of trip durations for saved requests, from stored summaries of spans of days.

A quantile cannot be added up like a count, but a sketch of the durations can
be merged with others and keeps its error bound. Sketches are stored for every
day and for aligned spans of 2, 4, 8 ... days. Any date range is a few such
spans put together, however long it is, so a request reads no trips.

Sketches are large and requests are many, so sketches are never sent to
requests. Those of one span are merged once for each choice of categories, and
a request gets a short list of evenly ranked durations from each of its spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.plans import requests
from ridelens.plans.store import stored_result
from ridelens.session import result_store
from ridelens.sources.tables import read_mart_at, read_panel_requests, table_path

LEVELS = 9  # spans of 1 to 256 days
SKETCH_SIZE = 2000  # a quantile's rank is off by less than 0.2 %
POINTS = 500  # durations that stand for a span; they put a rank off by 0.2 % at most, and by less than one trip below 500 trips
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def day_number(day: str) -> Column:
    return F.unix_date(F.col(day))


def duration_summaries(trips: DataFrame) -> DataFrame:
    """Number and sketch of the known durations per span of days, rider and bike type.

    ``level`` k and ``span`` s stand for the 2^k days from day s * 2^k on,
    counted from 1970. Their number is bounded by the calendar and the types.
    """
    known = trips.where("ride_duration_sec is not null")
    daily = known.groupBy(day_number("ride_date").alias("day"), *requests.CATEGORY_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("ride_duration_sec", SKETCH_SIZE).alias("sketch"))
    spans = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("day", k).alias("span")) for k in range(LEVELS)])
    return daily.select("*", F.inline(spans)).groupBy("level", "span", *requests.CATEGORY_KEYS).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def spans_of_ranges(ranges: DataFrame) -> DataFrame:
    """The stored spans that make up each date range from start_date to end_date, as level and span.

    Going up the levels, a span at either edge of what is left is taken where
    it has no partner inside the range; the highest level takes all the rest.
    """
    pieces = []
    for k in range(LEVELS):
        first = -F.shiftright(-day_number("start_date"), k)  # the first span that begins inside the range
        after = F.shiftright(day_number("end_date") + 1, k)  # the first one that does not end inside it
        some = first < after
        if k == LEVELS - 1:
            taken = F.when(some, F.sequence(first, after - 1))
        else:
            edges = F.array(F.when(first % 2 != 0, first), F.when(after % 2 != 0, after - 1))
            taken = F.when(some, F.array_compact(edges))
        pieces.append(F.struct(F.lit(k).alias("level"), taken.alias("spans")))
    return ranges.select("*", F.inline(F.array(*pieces))).select("*", F.explode("spans").alias("span")).drop("spans")


def span_points(summaries: DataFrame, asked: DataFrame) -> DataFrame:
    """Number of known durations and ``POINTS`` evenly ranked ones for each span and choice of categories in ``asked``."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    merged = (
        summaries.repartition("level", "span")
        .join(asked, ["level", "span"])
        .where(requests.selection(asked))
        .groupBy("level", "span", "choice")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    return merged.select("level", "span", "choice", "n", F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("points"))


def weighted_quantiles(parts: str, total: str) -> Column:
    """The ``QUANTILES`` of all points in an array of (n, points), where a part's points share its weight n evenly."""
    weighted = F.transform(parts, lambda part: F.transform(
        part.points, lambda value: F.struct(value.alias("value"), (part.n / POINTS).alias("weight"))))
    start = F.struct(F.lit(0.0).alias("below"), *[F.lit(None).cast("long").alias(name) for name in QUANTILES])

    def step(seen: Column, point: Column) -> Column:
        # Ranks are whole numbers: half a trip less finds the right one although weights are rounded.
        reached = {name: seen.below >= F.ceil(F.col(total) * q) - 0.5 for name, q in QUANTILES.items()}
        return F.struct((seen.below + point.weight).alias("below"), *[
            F.when(done, seen[name]).otherwise(point.value).alias(name) for name, done in reached.items()])

    return F.aggregate(F.sort_array(F.flatten(weighted)), start, step)


def duration_quantiles_per_request(summaries: DataFrame, saved: DataFrame) -> DataFrame:
    """Known durations of each served request and their approximate quartiles and 99th percentile, in seconds.

    A quantile is one of the durations; its rank is within one percent of the
    one asked for. Without known durations all quantiles are NULL.
    """
    served = requests.served_requests(saved).withColumn("choice", F.to_json(F.struct("rider_types", "bike_types")))
    days = summaries.where("level = 0").agg(F.min("span").alias("first"), F.max("span").alias("last"))
    first, last = (F.date_from_unix_date(days.select(c).scalar()) for c in ("first", "last"))
    within = served.withColumn("start_date", F.greatest("start_date", first)).withColumn("end_date", F.least("end_date", last))
    pieces = spans_of_ranges(within.where("start_date <= end_date"))
    points = span_points(summaries, pieces.select("level", "span", "choice", "rider_types", "bike_types").distinct())
    answers = (
        pieces.select("request_id", "level", "span", "choice")
        .join(points, ["level", "span", "choice"])
        .groupBy("request_id")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("n", "points")).alias("parts"))
        .select("request_id", "n", weighted_quantiles("parts", "n").alias("found"))
    )
    return served.select("request_id").join(answers, "request_id", "left").select(
        "request_id", F.coalesce("n", F.lit(0)).alias("known_durations"), *[F.col(f"found.{name}") for name in QUANTILES])


def duration_quantiles_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Answers from summaries that are stored until the mart changes."""
    mart = table_path(folder, "ride_mart")
    location = stored_result(
        spark, result_store(spark), "duration-summaries", mart,
        lambda to: duration_summaries(read_mart_at(spark, mart)).write.parquet(to))
    return requests.once_per_selection(
        duration_quantiles_per_request, spark.read.parquet(location), read_panel_requests(spark, folder))
