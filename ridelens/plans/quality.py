"""Data-quality reports over delivered files and the mart.

All reports aggregate first and join only small aggregates, so a hot value
(one station, one day, one file) is summed in every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import clean_text, month_start, parse_time_text
from ridelens.plans import staging
from ridelens.schema import MART_COLUMNS, RAW_COLUMNS


def landing_delivery_profile(raw: DataFrame) -> DataFrame:
    """Per delivery: rows, rows without exact repeats, unusable start and end
    times, and the range of usable start times."""
    start = parse_time_text("started_at")
    per_row = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("source_file", "file_modified_at").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(start.isNull(), F.col("copies")).otherwise(F.lit(0))).alias("bad_starts"),
        F.sum(F.when(parse_time_text("ended_at").isNull(), F.col("copies")).otherwise(F.lit(0))).alias("bad_ends"),
        F.min(start).alias("min_start"),
        F.max(start).alias("max_start"),
    )


def repeated_ride_ids(mart: DataFrame) -> DataFrame:
    """Ride ids on more than one mart row: copies and distinct versions (all columns, NULLs equal).

    Ids are counted alone first; whole rows move only for those that repeat.
    """
    repeated = mart.groupBy("ride_id").count().where(F.col("count") > 1).select("ride_id")
    versions = mart.join(repeated, "ride_id", "left_semi").groupBy(*MART_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("ride_id").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.where(F.col("copies") > 1)


def late_rows_report(raw: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Rows of each file's current delivery whose start lies outside the file's month."""
    rows = staging.current_delivery_rows(raw)
    start = parse_time_text("started_at")
    by_month = (
        rows.where(start.isNotNull())
        .groupBy("source_file", month_start(start.cast("date")).alias("start_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    file_month = landing_files.groupBy(F.col("file_name").alias("source_file")).agg(
        F.max_by("data_month", "file_modified_at").alias("data_month")
    )
    joined = by_month.join(file_month, "source_file")
    file_month_start = F.to_date(F.concat(F.col("data_month"), F.lit("-01")))
    return joined.where(F.col("start_month") != file_month_start).select("source_file", "start_month", "rows")


def category_value_audit(raw: DataFrame) -> DataFrame:
    """Raw spellings of rider and bike type with their row counts and cleaned value."""
    pairs = raw.select(
        F.inline(
            F.array(
                F.struct(F.lit("member_casual").alias("column_name"), F.col("member_casual").alias("raw_value")),
                F.struct(F.lit("rideable_type").alias("column_name"), F.col("rideable_type").alias("raw_value")),
            )
        )
    )
    counts = pairs.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column_name", "raw_value", "rows", clean_text("raw_value").alias("cleaned_value"))


def mart_partition_inventory(mart: DataFrame) -> DataFrame:
    """Per day: rows, contributing source files (sorted), rows of unknown duration."""
    return mart.groupBy("ride_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("source_file")).alias("source_files"),
        F.count_if(F.col("ride_duration_sec").isNull()).alias("null_durations"),
    )


# Quantiles of known durations reported per month, and the sketch accuracy:
# a reported quantile's rank is within 1/DURATION_QUANTILE_ACCURACY of the
# month's known durations of the exact rank.
DURATION_QUANTILES = (0.25, 0.5, 0.75, 0.99)
DURATION_QUANTILE_ACCURACY = 10_000
ONE_DAY_SEC = 86_400


def duration_profile(mart: DataFrame) -> DataFrame:
    """Per month of the mart: how durations are spread, to size an outlier rule.

    Exact counts of trips, unknown, zero, negative and over-one-day
    durations, and quartiles plus the 99th percentile of known durations.
    The quantiles come from a bounded-memory sketch merged across tasks
    (``percentile_approx``), so no task ever holds a whole month's values;
    each is an actual duration of the month.
    """
    d = F.col("ride_duration_sec")
    quantiles = F.percentile_approx(d, list(DURATION_QUANTILES), DURATION_QUANTILE_ACCURACY)
    per_month = mart.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(d).alias("known_durations"),
        F.count_if(d == 0).alias("zero_durations"),
        F.count_if(d < 0).alias("negative_durations"),
        F.count_if(d > ONE_DAY_SEC).alias("over_one_day"),
        quantiles.alias("q"),
    )
    names = ("p25_sec", "median_sec", "p75_sec", "p99_sec")
    return per_month.select(
        "month",
        "trips",
        (F.col("trips") - F.col("known_durations")).alias("unknown_durations"),
        "zero_durations",
        "negative_durations",
        "over_one_day",
        *[F.col("q").getItem(i).alias(name) for i, name in enumerate(names)],
    )
