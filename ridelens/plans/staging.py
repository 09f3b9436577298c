"""Raw to staging to fact rows: typing, cleaning and the current delivery.

A delivery is one version of a monthly file, named by ``source_file`` and
``file_modified_at``. A file can be delivered again; its latest delivery is
the current one and earlier ones count for nothing.

Staging types the two time texts strictly (see
:func:`ridelens.functions.columns.parse_time_text`), trims the text fields
and turns empty text into NULL. A row whose start time is unusable cannot be
dated, so it is set aside (quarantined) with its raw values unchanged.
Nothing is deduplicated and no outlier rule applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import clean_text, parse_time_text, seconds_between
from ridelens.schema import CLEANED_TEXT_FIELDS, MART_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS


def current_deliveries(raw: DataFrame) -> DataFrame:
    """(source_file, file_modified_at) of the latest delivery of each file.

    One row per file name, so the result is small whatever the number of trips.
    """
    return raw.groupBy("source_file").agg(F.max("file_modified_at").alias("file_modified_at"))


def current_delivery_rows(raw: DataFrame) -> DataFrame:
    """Rows of the current delivery of each file; older deliveries are dropped.

    The list of deliveries goes to the rows: were the rows sent to their
    delivery instead, all rows of a large file would meet in one task.
    """
    return raw.join(F.broadcast(current_deliveries(raw)), ["source_file", "file_modified_at"], "left_semi")


def start_is_valid() -> F.Column:
    return parse_time_text("started_at").isNotNull()


def staged_rows(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed, cleaned rows whose start time is usable; columns named in ``keep`` stay as they are."""
    cleaned = {name: clean_text(name) for name in CLEANED_TEXT_FIELDS}
    cleaned["started_at"] = parse_time_text("started_at")
    cleaned["ended_at"] = parse_time_text("ended_at")
    return raw.where(start_is_valid()).select(
        *[cleaned[c].alias(c) if c in cleaned else F.col(c) for c in STAGED_COLUMNS], *keep
    )


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, whose start time is missing or unusable."""
    return raw.where(~start_is_valid()).select(*RAW_COLUMNS)


def fact_rows(staged: DataFrame, keep: tuple = ()) -> DataFrame:
    """Fact rows from staged rows: ride date of the start, duration in whole seconds; ``keep`` as for staging."""
    derived = {
        "ride_date": F.col("started_at").cast("date"),
        "ride_duration_sec": seconds_between("started_at", "ended_at"),
    }
    return staged.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in MART_COLUMNS], *keep)


def build_fact_trips(raw: DataFrame) -> DataFrame:
    """Fact rows of the current delivery of every landed file."""
    return fact_rows(staged_rows(current_delivery_rows(raw)))
