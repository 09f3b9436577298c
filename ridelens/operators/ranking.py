"""Busiest start stations, overall and per group.

Counting per station uses map-side partial aggregation, so a station that
holds a large share of all trips is summed in every task before the
shuffle. The per-group top-k ranks aggregated (group, station) rows only;
Spark applies the rank limit inside each task before the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.filters import filter_known_station

TOP_STATIONS = 10


def station_order():
    return [F.desc("trip_count"), F.asc("start_station_name")]


def top_start_stations(sel: DataFrame, k: int = TOP_STATIONS) -> DataFrame:
    """The k stations with most trips; ties by name in code point order."""
    counts = filter_known_station(sel).groupBy("start_station_name").agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.orderBy(*station_order()).limit(k)


def top_stations_per_group(counts: DataFrame, group_cols, k: int = TOP_STATIONS) -> DataFrame:
    """Rank (group, start_station_name, trip_count) rows within each group; keep k."""
    w = Window.partitionBy(*group_cols).orderBy(*station_order())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*group_cols, "rank", "start_station_name", "trip_count")
