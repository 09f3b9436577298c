"""The reusable daily rollup by rider and bike type.

One row per (ride_date, member_casual, rideable_type) with additive
measures: trips, the sum of known durations and their count. Its size is
bounded by days times category combinations, not by trips, and every
headline figure of any filter state can be answered from it (the member and
electric flags follow from the keys and the weekend flag from the date).

It is stored partitioned by month, a few hundred rows per file. After a
load, only the days the load changed are recomputed from the mart; the other
days of the affected months are carried over from the stored rollup. The new
month contents are stored in the shared checkpoint folder, with a plan, before
they replace the stored months, so a refresh never overwrites what it is
reading and the next one completes it after a stop. Days left empty disappear with their month's
rewrite, and months left empty are dropped.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.columns import is_electric, is_member, is_weekend, month_start
from ridelens.plans import load
from ridelens.plans.store import stored_result
from ridelens.schema import ROLLUP_COLUMNS, ROLLUP_KEYS
from ridelens.session import work_path
from ridelens.sources.tables import read_mart_at

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("ride_date", T.DateType()),
        T.StructField("member_casual", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("trips", T.LongType()),
        T.StructField("duration_sum", T.LongType()),
        T.StructField("duration_count", T.LongType()),
    ]
)
STORED_SCHEMA = T.StructType(list(ROLLUP_SCHEMA.fields) + [T.StructField("month", T.DateType())])


def daily_rollup(trips: DataFrame) -> DataFrame:
    """Aggregate trip rows to the rollup; NULL keys are groups of their own."""
    return trips.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("ride_duration_sec").alias("duration_sum"),
        F.count("ride_duration_sec").alias("duration_count"),
    )


def as_rollup(trips: DataFrame) -> DataFrame:
    """The daily rollup of trip rows; a stored rollup is taken as it is."""
    return trips if set(ROLLUP_COLUMNS) <= set(trips.columns) else daily_rollup(trips)


def station_rollup(trips: DataFrame) -> DataFrame:
    """Trips per day, rider type, bike type and known start station."""
    keys = (*ROLLUP_KEYS, "start_station_name")
    return trips.where(F.col("start_station_name").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))


def rollup_measures(rollup: DataFrame, *more_keys: str) -> DataFrame:
    """Rollup rows with the full set of additive trip measures."""
    trips = F.col("trips")
    return rollup.select(
        *more_keys,
        *ROLLUP_KEYS,
        trips,
        F.coalesce(F.col("duration_sum"), F.lit(0)).alias("duration_sum"),
        "duration_count",
        (is_member() * trips).cast("long").alias("member_trips"),
        (is_electric() * trips).cast("long").alias("electric_trips"),
        F.when(is_weekend(), trips).otherwise(F.lit(0)).cast("long").alias("weekend_trips"),
    )


def _with_month(rollup: DataFrame) -> DataFrame:
    return rollup.select(*ROLLUP_COLUMNS, month_start().alias("month"))


def _one_task_a_month(rows: DataFrame) -> DataFrame:
    return rows.repartition("month")


def store_rollup(rollup: DataFrame, location: str) -> None:
    """Write the rollup as a new table partitioned by month."""
    (
        _one_task_a_month(_with_month(rollup))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(location)
    )


def read_rollup(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(location).select(*ROLLUP_COLUMNS)


def cached_rollup(spark: SparkSession, mart_location: str, store_location: str) -> DataFrame:
    """The rollup of the mart at ``mart_location``, computed only if the store has none for its present state."""
    trips = read_mart_at(spark, mart_location)
    location = stored_result(spark, store_location, "rollup", mart_location, lambda to: store_rollup(daily_rollup(trips), to))
    return read_rollup(spark, location)


def cached_station_rollup(spark: SparkSession, mart_location: str, store_location: str) -> DataFrame:
    """Trips per day, categories and start station, kept like the rollup."""
    trips = read_mart_at(spark, mart_location)
    location = stored_result(
        spark, store_location, "station-rollup", mart_location, lambda to: station_rollup(trips).write.parquet(to))
    return spark.read.parquet(location)


def refresh_rollup(
    spark: SparkSession, rollup_location: str, mart: DataFrame, result: load.LoadResult
) -> None:
    """Bring the stored rollup up to date with a mart after a load.

    The changed days (bounded by the calendar) pass through the driver as a
    literal list, so both the mart scan and the rollup scan prune to the
    partitions they touch. A refresh that stops while months are replaced is
    completed by the next one.
    """
    table = load.partitioned_table(spark, "ridelens_rollup_", rollup_location, STORED_SCHEMA, "month")
    work = work_path(spark, "ridelens", "rollup-refresh")
    load.finish_overwrite(spark, table, work, "month", _one_task_a_month)
    days = [r.ride_date for r in result.changed_days.select("ride_date").collect()]
    if not days:
        return
    months = sorted({d.replace(day=1) for d in days})
    kept = spark.table(table).where(F.col("month").isin(*months)).where(~F.col("ride_date").isin(*days)).select(*ROLLUP_COLUMNS)
    fresh = daily_rollup(mart.where(F.col("ride_date").isin(*days)))
    # The new month contents are stored first, so the overwrite never reads the months it replaces.
    contents = posixpath.join(work, f"months-{uuid.uuid4().hex}")
    _with_month(kept.unionByName(fresh)).write.parquet(contents)
    filled = {r.month for r in spark.read.parquet(contents).select("month").distinct().collect()}
    emptied = [m for m in months if m not in filled]
    load.overwrite_partitions(spark, table, work, contents, emptied, "month", _one_task_a_month)
