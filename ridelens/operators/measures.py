"""Additive trip measures and the headline figures derived from them.

Every headline figure is a ratio of additive sums, so it can be computed in
two cheap steps over one scan: sums per bike type (with map-side partial
aggregation, so a hot key never lands whole in one task) and then a merge of
those few rows. The same merge works on any pre-aggregated input with the
same measure columns, such as the daily rollup. Averages are never averaged:
the mean duration is an exact integer sum over a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import is_electric, is_member, is_weekend, safe_divide, top_key_struct

MEASURES = ("trips", "duration_sum", "duration_count", "member_trips", "electric_trips", "weekend_trips")

KPI_COLUMNS = ("trips", "avg_duration_sec", "member_share", "electric_share", "top_bike_type", "top_bike_trips")


def measure_aggregates() -> list[Column]:
    """Aggregates of raw trip rows into the additive measures."""
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum("ride_duration_sec").alias("duration_sum"),
        F.count("ride_duration_sec").alias("duration_count"),
        F.sum(is_member()).cast("long").alias("member_trips"),
        F.sum(is_electric()).cast("long").alias("electric_trips"),
        F.count_if(is_weekend()).alias("weekend_trips"),
    ]


def merge_aggregates(measures=MEASURES) -> list[Column]:
    """Aggregates that merge rows already holding additive measures."""
    return [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]


def trip_measures(trips: DataFrame, keys) -> DataFrame:
    """Additive measures of raw trip rows per key."""
    return trips.groupBy(*keys).agg(*measure_aggregates())


def ratio_columns() -> list[Column]:
    """Headline ratios from merged measures; NULL when the divisor is 0."""
    return [
        safe_divide("duration_sum", "duration_count").alias("avg_duration_sec"),
        safe_divide("member_trips", "trips").alias("member_share"),
        safe_divide("electric_trips", "trips").alias("electric_share"),
        safe_divide("weekend_trips", "trips").alias("weekend_share"),
    ]


def headline_figures(by_bike: DataFrame, keys=()) -> DataFrame:
    """Merge per-bike-type measures into headline figures per key.

    ``by_bike`` holds ``keys``, ``rideable_type`` and the measure columns.
    The top bike type has the most trips, ties going to the smallest type by
    code point with a NULL type last; types without trips never win.
    """
    keys = list(keys)
    merged = by_bike.groupBy(*keys).agg(
        *merge_aggregates(),
        F.min(F.when(F.col("trips") > 0, top_key_struct("trips", "rideable_type"))).alias("top"),
    )
    return merged.select(
        *keys,
        *MEASURES,
        *ratio_columns(),
        F.col("top.key").alias("top_bike_type"),
        F.col("top.count").cast("long").alias("top_bike_trips"),
    )


def kpis(trips: DataFrame, keys=()) -> DataFrame:
    """Headline figures per key straight from trip rows, in one scan."""
    keys = list(keys)
    return headline_figures(trip_measures(trips, keys + ["rideable_type"]), keys).select(*keys, *KPI_COLUMNS)


def total_trips(sel: DataFrame) -> DataFrame:
    """(trips): the number of selected trips, 0 when there are none."""
    return sel.agg(F.count(F.lit(1)).alias("trips"))


def avg_duration(sel: DataFrame) -> DataFrame:
    """(avg_duration_sec): mean of known durations, as an exact sum over a count."""
    return sel.agg(safe_divide(F.sum("ride_duration_sec"), F.count("ride_duration_sec")).alias("avg_duration_sec"))


def member_share(sel: DataFrame) -> DataFrame:
    """(member_share): fraction of trips whose rider type is exactly ``member``."""
    return sel.agg(safe_divide(F.sum(is_member()), F.count(F.lit(1))).alias("member_share"))


def electric_share(sel: DataFrame) -> DataFrame:
    """(electric_share): fraction of trips whose bike type contains ``electric`` in any case."""
    return sel.agg(safe_divide(F.sum(is_electric()), F.count(F.lit(1))).alias("electric_share"))


def weekend_share(sel: DataFrame) -> DataFrame:
    """(weekend_share): fraction of trips on a Saturday or Sunday."""
    return sel.agg(safe_divide(F.count_if(is_weekend()), F.count(F.lit(1))).alias("weekend_share"))


def top_bike_type(sel: DataFrame) -> DataFrame:
    """(rideable_type, trips) of the most used bike type; no row when there are no trips."""
    by_bike = sel.groupBy("rideable_type").agg(F.count(F.lit(1)).alias("trips"))
    top = by_bike.agg(F.min(top_key_struct("trips", "rideable_type")).alias("top"))
    return top.where(F.col("top").isNotNull()).select(
        F.col("top.key").alias("rideable_type"), F.col("top.count").alias("trips")
    )
