"""Flags, calendar helpers, parsing and exact arithmetic as Column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable time text: date and time of day with an optional 1 to 6 digit
# fraction of a second. Whether it names a real calendar time (no 30 February,
# no hour 24) is checked by the cast that follows the pattern test.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# White space removed at both ends of text fields.
EDGE_WHITESPACE = " \t\n\r\f\u000b"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c) -> Column:
    """Remove white space at both ends; inner characters and case stay."""
    return F.btrim(col(c), F.lit(EDGE_WHITESPACE))


def clean_text(c) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(trim_edges(c), F.lit(""))


def parse_time_text(c) -> Column:
    """Strictly parse a time text into ``timestamp_ntz``; NULL when unusable.

    The trimmed text must read ``YYYY-MM-DD HH:MM:SS`` with an optional
    ``.`` and 1 to 6 digits, and name a real calendar time.
    """
    text = trim_edges(c)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero; NULL if either is NULL.

    On ``timestamp_ntz`` values the difference is wall-clock time, so it does
    not depend on the session time zone.
    """
    return F.timestamp_diff("SECOND", col(start), col(end))


def is_member(c="member_casual") -> Column:
    """1 when the rider type is exactly ``member``, else 0 (NULL gives 0)."""
    return F.when(col(c) == F.lit("member"), F.lit(1)).otherwise(F.lit(0))


def is_electric(c="rideable_type") -> Column:
    """1 when the bike type contains ``electric`` in any letter case, else 0."""
    return F.when(F.lower(col(c)).contains("electric"), F.lit(1)).otherwise(F.lit(0))


def month_start(c="ride_date") -> Column:
    """First day of the month, as a date."""
    return F.trunc(col(c), "month")


def day_of_week(c="ride_date") -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(col(c))


def is_weekend(c="ride_date") -> Column:
    return F.dayofweek(col(c)).isin(1, 7)


def day_type(c="ride_date") -> Column:
    """``Weekend`` for Saturday and Sunday, otherwise ``Weekday``; no holidays."""
    return F.when(is_weekend(c), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def seconds_to_minutes(c) -> Column:
    return col(c).cast("double") / F.lit(60.0)


def days_between(start, end) -> Column:
    """End minus start in days; ISO date text is accepted as well as dates."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def share_to_percent(share) -> tuple[Column, Column]:
    """A 0-1 share as a percentage and its complement to 100 (which absorbs unknown values)."""
    pct = col(share).cast("double") * F.lit(100.0)
    return pct, F.lit(100.0) - pct


def safe_divide(numerator, denominator) -> Column:
    """Division as a double that gives NULL for a zero or NULL divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def pct_change(curr, prev) -> Column:
    """(curr - prev) / prev as a fraction; NULL when prev is 0 or missing."""
    c = col(curr).try_cast("double")
    p = col(prev).try_cast("double")
    return F.try_divide(c - p, p)


def trend_direction(delta) -> Column:
    """Name the sign of a change; NULL stays NULL."""
    d = col(delta)
    return (
        F.when(d > 0, F.lit("increased"))
        .when(d < 0, F.lit("decreased"))
        .when(d == 0, F.lit("stayed flat"))
    )


def rounded_percent(part, total) -> Column:
    """100 * part / total rounded to 2 decimals, halves away from zero.

    Computed in exact integer arithmetic on non-negative counts, so the
    rounding never depends on how a double happens to approximate the ratio.
    NULL when total is 0 or NULL.
    """
    p = col(part).cast("long")
    t = col(total).cast("long")
    numerator = p * F.lit(20000) + t
    denominator = t * F.lit(2)
    whole = numerator - F.pmod(numerator, denominator)
    hundredths = (whole.cast("decimal(38,0)") / denominator.cast("decimal(38,0)")).cast("long")
    return F.when(t > 0, hundredths.cast("double") / F.lit(100.0))


def top_key_struct(count, key) -> Column:
    """Ordering struct for 'most trips first, ties to the smallest key, NULL key last'.

    ``min`` over these structs picks the winner in one aggregate.
    """
    return F.struct(
        (-col(count)).alias("neg_count"),
        col(key).isNull().alias("key_is_null"),
        col(key).alias("key"),
        col(count).alias("count"),
    )
