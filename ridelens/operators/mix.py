"""Trip counts split by rider type, bike type and day type.

Ties in "largest first" orderings go to the smaller value by code point,
with NULL last, so every listing is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import day_type, month_start, rounded_percent, safe_divide

def trip_count():
    return F.count(F.lit(1))


def trips_by_rider_type(sel: DataFrame) -> DataFrame:
    """(member_casual, trip_count), largest first; NULL is a group of its own."""
    return (
        sel.groupBy("member_casual")
        .agg(trip_count().alias("trip_count"))
        .orderBy(F.desc("trip_count"), F.asc_nulls_last("member_casual"))
    )


def trips_by_bike_type(sel: DataFrame) -> DataFrame:
    """(rideable_type, trips), largest first; NULL is a group of its own."""
    return (
        sel.groupBy("rideable_type")
        .agg(trip_count().alias("trips"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("rideable_type"))
    )


def weekday_weekend_split(sel: DataFrame) -> DataFrame:
    """(day_type, trip_count, pct_share), largest first.

    ``pct_share`` is 100 x count / all selected trips, rounded to 2 decimals
    half away from zero; it is not normalised per day. The window spans at
    most two aggregated rows.
    """
    counts = sel.groupBy(day_type().alias("day_type")).agg(trip_count().alias("trip_count"))
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.select(
        "day_type", "trip_count", rounded_percent("trip_count", total).alias("pct_share")
    ).orderBy(F.desc("trip_count"), "day_type")


def rider_mix_by_month(trips: DataFrame) -> DataFrame:
    """(month, member_casual, trip_count, share of the month's trips)."""
    counts = trips.groupBy(month_start().alias("month"), "member_casual").agg(trip_count().alias("trip_count"))
    month_total = F.sum("trip_count").over(Window.partitionBy("month"))
    return counts.select("month", "member_casual", "trip_count", safe_divide("trip_count", month_total).alias("share"))


def weekday_weekend_by_month(trips: DataFrame) -> DataFrame:
    """(month, day_type, trip_count, pct_share of the month's trips)."""
    counts = trips.groupBy(month_start().alias("month"), day_type().alias("day_type")).agg(
        trip_count().alias("trip_count")
    )
    month_total = F.sum("trip_count").over(Window.partitionBy("month"))
    return counts.select("month", "day_type", "trip_count", rounded_percent("trip_count", month_total).alias("pct_share"))
