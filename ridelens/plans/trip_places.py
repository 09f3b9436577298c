"""Give trips that lack a station the nearest known one by their coordinates.

The nearest station is found with equality joins only. Places are points of
the unit sphere, which is cut into cubes of several sizes, each four times the
last. Every station is listed in its own cube and the 26 around it. A place
first looks for the smallest size at which its cube lists a station: that
one is less than 3.5 cube edges away. At the next size its cube therefore lists
every station that could be nearer, and only those are compared.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.plans import staging, stations
from ridelens.schema import MART_COLUMNS
from ridelens.sources.tables import read_ride_landing

EARTH_RADIUS_M = 6_371_000
SMALLEST_EDGE = 5e-5  # of the sphere's radius: about 320 metres
SIZES = 10  # the two largest cubes span the whole sphere
ENDS = ("start", "end")


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Metres along the great circle between two places in degrees."""
    north, east = (F.radians(F.col(b) - F.col(a)) / 2 for a, b in ((lat_a, lat_b), (lng_a, lng_b)))
    across = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east), F.lit(2))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(F.pow(F.sin(north), F.lit(2)) + across)))


def _cubes(size: Column) -> list[Column]:
    """Numbers of the cube that holds the place (lat, lng), along each axis."""
    lat, lng = F.radians("lat"), F.radians("lng")
    edge = SMALLEST_EDGE * F.pow(F.lit(4.0), size)
    return [F.floor(axis / edge) for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def _with_cubes(places: DataFrame, sizes: Column) -> DataFrame:
    sized = places.withColumn("size", sizes)
    return sized.select("*", *[c.alias(axis) for c, axis in zip(_cubes(F.col("size")), "xyz")])


def nearest_stations(places: DataFrame, directory: DataFrame) -> DataFrame:
    """(lat, lng, station_id, station_name, gap_m) of the nearest station for each distinct place.

    ``directory`` has station_id, station_name, lat and lng; stations without
    a position are left out. Equal distances go to the smallest station id. An
    empty directory gives no rows.
    """
    cube = ["size", "x", "y", "z"]
    every_size = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1)))
    around = F.array(*[F.struct(*[F.lit(step).alias(f"d{axis}") for step, axis in zip(steps, "xyz")])
                       for steps in itertools.product((-1, 0, 1), repeat=3)])
    known = directory.where("lat is not null and lng is not null")
    listed = _with_cubes(known, every_size).select("*", F.inline(around)).select(
        "size", *[(F.col(axis) + F.col(f"d{axis}")).alias(axis) for axis in "xyz"],
        "station_id", "station_name", F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng"))
    distinct = places.select("lat", "lng").distinct()
    first = _with_cubes(distinct, every_size).join(listed.select(*cube).distinct(), cube, "left_semi").groupBy("lat", "lng").agg(
        F.min("size").alias("first"))
    compared = _with_cubes(first, F.least(F.col("first") + 1, F.lit(SIZES - 1))).join(listed, cube)
    found = compared.groupBy("lat", "lng").agg(F.min(F.struct(
        distance_m("lat", "lng", "station_lat", "station_lng").alias("gap_m"), "station_id", "station_name")).alias("nearest"))
    return found.select("lat", "lng", "nearest.station_id", "nearest.station_name", "nearest.gap_m")


def complete_trip_stations(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """Fact rows of the current deliveries, with the nearest station at ends that name none.

    An end is completed if both its station id and name are missing and its
    coordinates are readable. start_gap_m and end_gap_m tell how far the
    station is; they are NULL at ends that stay as they were.
    """
    places = {}
    for end in ENDS:
        lat, lng = stations.position(f"{end}_lat", f"{end}_lng")
        places |= {f"{end}_lat": lat, f"{end}_lng": lng}
    keep = tuple(places)
    trips = staging.fact_rows(staging.staged_rows(staging.current_delivery_rows(raw).withColumns(places), keep), keep)
    # Ends that need no station get a latitude that no place has, spread over many values so that they don't meet in one task.
    nowhere = 1000 + F.pmod(F.xxhash64("ride_id", "started_at"), F.lit(10_000))
    lacking = {end: F.expr(f"{end}_station_id is null and {end}_station_name is null and {end}_lat is not null and {end}_lng is not null")
               for end in ENDS}
    trips = trips.withColumns({f"{end}_lat": F.when(lacking[end], F.col(f"{end}_lat")).otherwise(nowhere) for end in ENDS})
    both = F.inline(F.array(*[F.struct(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng")) for end in ENDS]))
    nearest = nearest_stations(trips.select(both).where("lat <= 90"), directory)
    for end in ENDS:
        found = nearest.select(F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"), F.col("station_id").alias(f"{end}_found"),
                               F.col("station_name").alias(f"{end}_found_name"), F.col("gap_m").alias(f"{end}_gap_m"))
        trips = trips.join(found, [f"{end}_lat", f"{end}_lng"], "left").withColumns({
            f"{end}_station_id": F.coalesce(f"{end}_station_id", f"{end}_found"),
            f"{end}_station_name": F.coalesce(f"{end}_station_name", f"{end}_found_name")})
    return trips.select(*MART_COLUMNS, *[f"{end}_gap_m" for end in ENDS])


def complete_trip_stations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the delivered trips from the stored station directory."""
    directory = stations.station_directory_from_tables(spark, folder)
    return complete_trip_stations(read_ride_landing(spark, folder), directory)
