"""Streaming jobs over the delivered-rows table of a data folder, run until caught up."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import load
from ridelens.session import work_path
from ridelens.sources.tables import read_ride_mart, table_path
from ridelens.streaming import deliveries


def _landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.read_table_stream(spark, table_path(folder, "ride_landing"))


def stream_load_landing_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's deliveries into a copy of its mart; return the mart when caught up."""
    work = work_path(spark, "ridelens", f"stream-load-{uuid.uuid4().hex}")
    mart_location = posixpath.join(work, "mart")
    load.write_partitioned_mart(read_ride_mart(spark, folder), mart_location)
    query = deliveries.start_delivery_load(
        spark, _landing_stream(spark, folder), mart_location, work, posixpath.join(work, "checkpoint")
    )
    query.awaitTermination()
    return load.read_partitioned_mart(spark, mart_location)


def stream_daily_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's deliveries into daily counts; return the current view when caught up."""
    work = work_path(spark, "ridelens", f"stream-counts-{uuid.uuid4().hex}")
    counts_location = posixpath.join(work, "delivery_counts")
    query = deliveries.start_daily_counts(
        _landing_stream(spark, folder), counts_location, posixpath.join(work, "checkpoint")
    )
    query.awaitTermination()
    return deliveries.current_daily_counts(spark.read.parquet(counts_location))
