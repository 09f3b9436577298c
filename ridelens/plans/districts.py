"""Group stations into districts that keep many trips inside.

A grouping scores the share of trips with both ends in one district, minus the
sum over districts of the squared share of trip ends that lie in it. The search
works on trips summed up per pair of stations. In every round half of the
stations, picked by a hash, may move to the linked district that raises the
score most; all at once would chase each other. When the rounds no longer help,
districts become the points of a smaller graph and move as wholes. Last, single
stations move once more between the final districts.

Scores are compared as whole numbers and ties go to the smallest id, so neither
row order nor file layout changes the result.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import work_path
from ridelens.sources.tables import read_ride_mart

ROUNDS = 8  # most rounds of moves on one graph
PATIENCE = 2  # rounds without a better score before a graph is left
MOVING_PART = 2  # one in so many points may move in a round


def cut(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table in the shared work folder and read it back, so no round depends on earlier ones.

    A checkpoint would keep the estimated size, which every join multiplies:
    after some twenty rounds the planner would do nothing but multiply.
    """
    location = work_path(rows.sparkSession, "ridelens", "districts", uuid.uuid4().hex)
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def station_links(trips: DataFrame) -> DataFrame:
    """(a, b, n): trips between two different stations, listed from both sides."""
    known = trips.where("start_station_id <> end_station_id").groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(F.struct(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")),
                    F.struct(F.col("end_station_id").alias("a"), F.col("start_station_id").alias("b")))
    return known.select(F.inline(sides), "n").groupBy("a", "b").agg(F.sum("n").alias("n"))


@dataclass
class Grouping:
    """Points with their district, trip ends (``ends``), those on trips inside (``inside``) and next district (``choice``)."""

    points: DataFrame
    score: int  # the score times the square of all trip ends
    settled: bool  # no point would gain by a move


def weigh(links: DataFrame, districts: DataFrame, total: int) -> Grouping:
    """Score a grouping (point, district, ends) and find every point's best move."""
    of_a = districts.select(F.col("point").alias("a"), F.col("district").alias("own"), "ends")
    sizes = districts.groupBy("district").agg(F.sum("ends").alias("size"))
    # A point's trips to itself move with it, so they count for no choice.
    ties = links.where("a <> b").join(districts.select(F.col("point").alias("b"), "district"), "b").select("a", "district", "n")
    staying = districts.select(F.col("point").alias("a"), "district", F.lit(0).cast("long").alias("n"))
    options = ties.unionByName(staying).groupBy("a", "district").agg(F.sum("n").alias("n")).join(of_a, "a").join(sizes, "district")
    stays = F.col("district") == F.col("own")
    others = (F.col("size") - F.when(stays, F.col("ends")).otherwise(0)).cast("double")
    gain = F.col("n") / F.lit(float(total)) - F.col("ends") * others / F.lit(float(total) ** 2)
    best = F.min(F.struct((-gain).alias("loss"), (~stays).alias("moves"), "district"))
    points = cut(options.groupBy(F.col("a").alias("point"), F.col("own").alias("district"), "ends").agg(
        F.sum(F.when(stays, F.col("n"))).alias("inside"), best.district.alias("choice")))
    squared = F.col("ends").cast("decimal(19,0)") * F.col("ends").cast("decimal(19,0)")
    sums = points.groupBy("district").agg(
        F.sum("ends").alias("ends"), F.sum("inside").alias("inside"), F.count_if(F.col("choice") != F.col("district")).alias("moves")
    ).agg(F.sum("inside").alias("inside"), F.sum(squared).alias("squares"), F.sum("moves").alias("moves")).first()
    return Grouping(points, (sums.inside or 0) * total - int(sums.squares or 0), not sums.moves)


def improve(links: DataFrame, districts: DataFrame, total: int, seed: int) -> tuple[Grouping, bool]:
    """Move points in rounds; return the best grouping met and whether it beats the first."""
    best = current = weigh(links, districts, total)
    first, waited = best.score, 0
    for number in range(ROUNDS):
        if current.settled or waited == PATIENCE:
            break
        may_move = F.pmod(F.xxhash64("point", F.lit(seed + number)), F.lit(MOVING_PART)) == 0
        moved = F.when(may_move, F.col("choice")).otherwise(F.col("district"))
        current = weigh(links, current.points.select("point", moved.alias("district"), "ends"), total)
        better = current.score > best.score
        best, waited = (current, 0) if better else (best, waited + 1)
    return best, best.score > first


def station_districts(trips: DataFrame) -> DataFrame:
    """(station_id, district, trips, inside_trips) of every station with a trip to or from another one.

    A district is named after its smallest station id. Trips without both
    station ids, and those that end where they started, are left out;
    repeated rows count. Stations that no chain of trips links are never in
    one district.
    """
    between = cut(station_links(trips))
    total = between.agg(F.sum("n")).first()[0] or 0
    stations = between.groupBy(F.col("a").alias("point")).agg(F.sum("n").alias("ends"))
    members = cut(stations.select(F.col("point").alias("station"), "point", "ends"))
    links, seed, helped = between, 0, total > 0
    while helped:
        alone = members.groupBy("point").agg(F.sum("ends").alias("ends")).select("point", F.col("point").alias("district"), "ends")
        found, helped = improve(links, alone, total, seed)
        seed += ROUNDS
        if helped:
            joined = found.points.select("point", "district")
            members = cut(members.join(joined, "point").select("station", F.col("district").alias("point"), "ends"))
            links = cut(links.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b").groupBy(
                F.col("to_a").alias("a"), F.col("to_b").alias("b")).agg(F.sum("n").alias("n")))
    last, _ = improve(between, members.select(F.col("station").alias("point"), F.col("point").alias("district"), "ends"), total or 1, seed)
    names = last.points.groupBy("district").agg(F.min("point").alias("name"))
    return last.points.join(names, "district").select(
        F.col("point").alias("station_id"), F.col("name").alias("district"), F.col("ends").alias("trips"), F.col("inside").alias("inside_trips"))


def station_districts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return station_districts(read_ride_mart(spark, folder))
