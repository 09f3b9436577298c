"""The station dimension, built from what the delivered trips say about their stations."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import clean_text
from ridelens.plans import staging
from ridelens.plans.load_jobs import fresh_work_folder
from ridelens.sources.tables import read_ride_landing

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
MEDIAN_CELL = 1e-4  # degrees, about ten metres


def coordinate(text: str, limit: int) -> Column:
    """A delivered latitude or longitude in degrees; NULL where it is no plain number from -limit to limit."""
    value = F.when(clean_text(text).rlike(PLAIN_NUMBER), clean_text(text).try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


def position(lat: str, lng: str) -> tuple[Column, Column]:
    """Latitude and longitude; both NULL where both are 0, which stands for an unknown place."""
    known = ~F.coalesce((coordinate(lat, 90) == 0) & (coordinate(lng, 180) == 0), F.lit(False))
    return F.when(known, coordinate(lat, 90)), F.when(known, coordinate(lng, 180))


def sightings(rows: DataFrame) -> DataFrame:
    """station_id, station_name, lat and lng of both ends of every delivered row that name a station id."""
    ends = []
    for end in ("start", "end"):
        lat, lng = position(f"{end}_lat", f"{end}_lng")
        ends.append(F.struct(
            clean_text(f"{end}_station_id").alias("station_id"), clean_text(f"{end}_station_name").alias("station_name"),
            lat.alias("lat"), lng.alias("lng")))
    return rows.select(F.inline(F.array(*ends))).where("station_id is not null")


def medians(values: DataFrame, keys: list[str], cell: float) -> DataFrame:
    """The exact median of ``value`` per group: the mean of the two middle ones where their number is even.

    ``values`` has the keys, value and n, how often it occurs. Cells of the
    number line are counted first, and only the cells that hold a middle value
    are put in order, so a group's values are never gathered.
    """
    counted = values.withColumn("cell", F.floor(F.col("value") / cell))
    in_order = Window.partitionBy(*keys).orderBy("cell")
    cells = counted.groupBy(*keys, "cell").agg(F.sum("n").alias("in_cell")).select(
        *keys, "cell", "in_cell",
        F.sum("in_cell").over(in_order).alias("up_to"), F.sum("in_cell").over(Window.partitionBy(*keys)).alias("total"))
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")  # the ranks of the middle values
    middle = cells.where((F.col("up_to") >= lower) & (F.col("up_to") - F.col("in_cell") < upper))
    within = Window.partitionBy(*keys, "cell").orderBy("value")
    ranked = counted.join(middle, [*keys, "cell"]).withColumn(
        "rank", F.sum("n").over(within) + F.col("up_to") - F.col("in_cell"))
    return ranked.where((F.col("rank") >= lower) & (F.col("rank") - F.col("n") < upper)).groupBy(*keys).agg(
        F.avg("value").alias("median"))


def station_directory(raw: DataFrame) -> DataFrame:
    """Name, position and number of sightings of every station id in the current deliveries.

    The name is the one sighted most often (ties: the smallest), latitude and
    longitude are medians of the readable values. All of them come from counts
    of equal values, which every task adds up before anything moves, so a
    station with a large share of the trips is no burden.
    """
    seen = sightings(staging.current_delivery_rows(raw))
    counted = seen.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("n"))
    # NULL sorts first, so a missing name needs a flag of its own to lose against any other.
    order = F.struct(F.col("station_name").isNull().alias("missing"), (-F.col("n")).alias("rank"), "station_name")
    names = counted.groupBy("station_id").agg(F.min(order).alias("best"), F.sum("n").alias("sightings"))
    axes = F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).alias("value")) for c in ("lat", "lng")])
    values = seen.select("station_id", F.inline(axes)).where("value is not null").groupBy("station_id", "axis", "value").agg(
        F.count(F.lit(1)).alias("n"))
    places = medians(values, ["station_id", "axis"], MEDIAN_CELL).groupBy("station_id").agg(
        *[F.max(F.when(F.col("axis") == c, F.col("median"))).alias(c) for c in ("lat", "lng")])
    return names.join(places, "station_id", "left").select(
        "station_id", F.col("best.station_name").alias("station_name"), "lat", "lng", "sightings")


def station_directory_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the directory as a table of the marts layer and return it."""
    location = posixpath.join(fresh_work_folder(spark, "stations"), "marts", "station_directory")
    station_directory(read_ride_landing(spark, folder)).write.parquet(location)
    return spark.read.parquet(location)
