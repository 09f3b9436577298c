"""Trip counts over time: daily and monthly series, bike mix, month over month, trend.

Periods without trips are absent, never zero-filled. "Previous", "first" and
"last" month mean months that have trips. Month-over-month and the trend
count every trip in the date range whatever its rider or bike type.

The monthly series have at most one row per calendar month, so ordering
them in one unpartitioned window, or gathering the latest two months in one
aggregate, handles a bounded number of rows however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import month_start, pct_change, trend_direction
from ridelens.functions.formatting import format_count, format_one_decimal
from ridelens.operators.filters import DEFAULT_FILTER, TripFilter, filter_trips

# Bike types shown as columns of the monthly bike mix matrix, in column order.
KNOWN_BIKE_TYPES = ("Electric_Scooter", "classic_bike", "docked_bike", "electric_bike")

def trip_count():
    return F.count(F.lit(1))


def trips_daily(sel: DataFrame) -> DataFrame:
    """Trips per day: (period, trip_count), oldest first."""
    return (
        sel.groupBy(F.col("ride_date").alias("period"))
        .agg(trip_count().alias("trip_count"))
        .orderBy("period")
    )


def trips_monthly(sel: DataFrame) -> DataFrame:
    """Trips per month: (period = first day of month, trip_count), oldest first."""
    return (
        sel.groupBy(month_start().alias("period"))
        .agg(trip_count().alias("trip_count"))
        .orderBy("period")
    )


def trips_over_time(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER, grain: str | None = None) -> DataFrame:
    """The series at the requested grain, or monthly when the span exceeds 45 days."""
    grain = grain or flt.default_grain
    if grain not in ("Daily", "Monthly"):
        raise ValueError(f"unknown grain {grain!r}")
    sel = filter_trips(trips, flt)
    return trips_daily(sel) if grain == "Daily" else trips_monthly(sel)


def monthly_totals(dated: DataFrame) -> DataFrame:
    """Trips per month with trips: (month, trips); categories are not filtered."""
    return dated.groupBy(month_start().alias("month")).agg(trip_count().alias("trips"))


def bike_mix_monthly(sel: DataFrame) -> DataFrame:
    """Trips per month and bike type, ordered by month then type."""
    return (
        sel.groupBy(month_start().alias("month"), "rideable_type")
        .agg(trip_count().alias("trip_count"))
        .orderBy("month", "rideable_type")
    )


def bike_mix_pivot(sel: DataFrame, types=KNOWN_BIKE_TYPES) -> DataFrame:
    """Month by bike type matrix of trip counts, zero-filled.

    One row per month with selected trips (other types still give their
    month a row); one ``bigint`` column per listed type, named exactly as
    the type. With ``types=None`` the columns are the types present in the
    selection, which costs one small job to find them.
    """
    if types is None:
        found = sel.where(F.col("rideable_type").isNotNull()).select("rideable_type").distinct()
        types = sorted(r[0] for r in found.collect())
    cells = [F.count_if(F.col("rideable_type") == F.lit(t)).alias(t) for t in types]
    return sel.groupBy(month_start().alias("month")).agg(*cells).orderBy("month")


def _latest_two(monthly: DataFrame) -> DataFrame:
    """One row holding the latest and the previous month with trips."""
    ranked = F.sort_array(F.collect_list(F.struct("month", "trips")), asc=False)
    latest = monthly.agg(ranked.alias("months"))
    curr = F.try_element_at(F.col("months"), F.lit(1))
    prev = F.try_element_at(F.col("months"), F.lit(2))
    return latest.select(
        curr.getField("month").alias("curr_month"),
        curr.getField("trips").alias("curr_trips"),
        prev.getField("month").alias("prev_month"),
        prev.getField("trips").alias("prev_trips"),
    )


def last_two_months(monthly: DataFrame) -> DataFrame:
    """The two latest (month, trips) rows with trips, latest first."""
    return monthly.orderBy(F.desc("month")).limit(2)


def nth_latest_month(monthly: DataFrame, offset: int) -> DataFrame:
    """The (month, trips) row ``offset`` places before the latest month with trips (0 is the latest)."""
    return monthly.orderBy(F.desc("month")).offset(offset).limit(1)


def first_last_month(monthly: DataFrame) -> DataFrame:
    """(first_trips, last_trips): counts of the earliest and latest months with trips; NULLs when none."""
    return monthly.agg(F.min_by("trips", "month").alias("first_trips"), F.max_by("trips", "month").alias("last_trips"))


def month_over_month(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Latest month with trips against the previous month with trips; always one row.

    Uses the date range only. ``change_label`` reads like ``-12.5%`` (or
    ``N/A`` without a previous month) and ``delta_label`` like
    ``-1,234 trips``.
    """
    return month_over_month_from_monthly(monthly_totals(trips.where(flt.date_predicate())))


def month_over_month_from_monthly(monthly: DataFrame) -> DataFrame:
    """The month-over-month row from monthly totals (month, trips)."""
    two = _latest_two(monthly)
    delta = F.col("curr_trips") - F.col("prev_trips")
    out = two.select("*", delta.alias("delta_trips"), pct_change("curr_trips", "prev_trips").alias("pct_change"))
    return out.select(
        "curr_month",
        "curr_trips",
        "prev_month",
        "prev_trips",
        "delta_trips",
        "pct_change",
        F.coalesce(
            F.concat(format_one_decimal(F.col("pct_change") * F.lit(100.0)), F.lit("%")), F.lit("N/A")
        ).alias("change_label"),
        F.concat(format_count("delta_trips"), F.lit(" trips")).alias("delta_label"),
    )


def month_over_month_series(trips: DataFrame) -> DataFrame:
    """Every month with trips against the previous month with trips."""
    monthly = monthly_totals(trips)
    w = Window.orderBy("month")
    return monthly.select(
        "month",
        "trips",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("trips").over(w).alias("prev_trips"),
    ).select(
        "month",
        "trips",
        "prev_month",
        "prev_trips",
        (F.col("trips") - F.col("prev_trips")).alias("delta_trips"),
        pct_change("trips", "prev_trips").alias("pct_change"),
    )


def overall_trend(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """First against last month with trips, and the direction of the change.

    Only for ranges spanning 60 days or more; no row otherwise, or when the
    range has no trips. The category selections are ignored.
    """
    monthly = monthly_totals(trips.where(flt.date_predicate()))
    trend = monthly.agg(
        F.min_by("trips", "month").alias("first_trips"),
        F.max_by("trips", "month").alias("last_trips"),
        F.count(F.lit(1)).alias("months"),
    ).where(F.col("months") > 0)
    if not flt.has_trend:
        trend = trend.limit(0)
    delta = F.col("last_trips") - F.col("first_trips")
    return trend.select("first_trips", "last_trips", delta.alias("delta"), trend_direction(delta).alias("direction"))
