"""Dashboard filter state and the trip selections it yields.

A category selection has three states, as on the dashboard:

- ``None`` (the default: every known value selected) keeps rows whose value
  is not NULL;
- an empty tuple (the selection cleared) applies no condition at all, so
  rows with an unknown value come back;
- a list keeps rows whose value equals one of the listed values exactly.

The date range includes both ends and is a bare range on ``ride_date``, so
Spark prunes partitions of a date-partitioned mart and pushes the rest of
the predicate into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import col

DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)

# Spans (end minus start, in days) that switch the dashboard's behaviour.
MONTHLY_GRAIN_ABOVE_DAYS = 45
TREND_FROM_DAYS = 60

GRAINS = ("Daily", "Monthly")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def category_predicate(column, values) -> Column | None:
    """Condition for one category selection; None means no condition."""
    c = col(column)
    if values is None:
        return c.isNotNull()
    values = tuple(values)
    if not values:
        return None
    return c.isin(*values)


def category_match(value, selection) -> Column:
    """Row-wise form of :func:`category_predicate` for a selection held in an array column.

    NULL array: value not NULL; empty array: always true; otherwise the value
    equals a listed element exactly.
    """
    v = col(value)
    s = col(selection)
    return (
        F.when(s.isNull(), v.isNotNull())
        .when(F.size(s) == 0, F.lit(True))
        .otherwise(F.coalesce(F.array_contains(s, v), F.lit(False)))
    )


@dataclass(frozen=True)
class TripFilter:
    """One dashboard filter state."""

    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END
    rider_types: tuple | None = None
    bike_types: tuple | None = None

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        for name in ("rider_types", "bike_types"):
            value = getattr(self, name)
            if value is not None:
                object.__setattr__(self, name, tuple(value))
        if self.start > self.end:
            raise ValueError(f"start date {self.start} is after end date {self.end}")

    @property
    def span_days(self) -> int:
        """End minus start in days: one less than the days included."""
        return (self.end - self.start).days

    @property
    def default_grain(self) -> str:
        return "Monthly" if self.span_days > MONTHLY_GRAIN_ABOVE_DAYS else "Daily"

    @property
    def has_trend(self) -> bool:
        return self.span_days >= TREND_FROM_DAYS

    def date_predicate(self) -> Column:
        return F.col("ride_date").between(F.lit(self.start), F.lit(self.end))

    def predicate(self) -> Column:
        parts = [self.date_predicate()]
        for column, values in (("member_casual", self.rider_types), ("rideable_type", self.bike_types)):
            p = category_predicate(column, values)
            if p is not None:
                parts.append(p)
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out


DEFAULT_FILTER = TripFilter()


def filter_date_range(trips: DataFrame, start, end) -> DataFrame:
    """Trips dated from start to end, both included; a reversed range raises."""
    return trips.where(TripFilter(start, end, (), ()).date_predicate())


def filter_rider_types(trips: DataFrame, values) -> DataFrame:
    p = category_predicate("member_casual", values)
    return trips if p is None else trips.where(p)


def filter_bike_types(trips: DataFrame, values) -> DataFrame:
    p = category_predicate("rideable_type", values)
    return trips if p is None else trips.where(p)


def filter_trips(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Trips under the full filter: date range and both category selections."""
    return trips.where(flt.predicate())


def filter_default_selection(trips: DataFrame) -> DataFrame:
    """The dashboard's default selection: 2024, both categories known."""
    return filter_trips(trips, DEFAULT_FILTER)


def filter_known_station(trips: DataFrame) -> DataFrame:
    """Drop trips without a start station name; an empty name is kept."""
    return trips.where(F.col("start_station_name").isNotNull())
