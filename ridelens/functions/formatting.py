"""Text formatting of figures, as Column expressions.

One-decimal figures round the exact binary value of the double with exact
ties going to even (``format_number`` does this) and carry no thousands
separator. Counts get a ``,`` every three digits. A NULL figure gives NULL
text, never a word such as ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import col


def format_count(c) -> Column:
    """Whole number with ``,`` every three digits; fractions are truncated."""
    return F.format_number(col(c).try_cast("long"), 0)


def format_one_decimal(c) -> Column:
    """One decimal, exact ties to even, no grouping separator."""
    return F.replace(F.format_number(col(c).try_cast("double"), 1), F.lit(","), F.lit(""))


def format_minutes(seconds) -> Column:
    """Seconds as minutes to one decimal, e.g. ``12.2 min``."""
    return F.concat(format_one_decimal(col(seconds).cast("double") / F.lit(60.0)), F.lit(" min"))


def format_percent(share) -> Column:
    """A 0-1 share as a percentage to one decimal, e.g. ``57.1%``."""
    return F.concat(format_one_decimal(col(share).cast("double") * F.lit(100.0)), F.lit("%"))
