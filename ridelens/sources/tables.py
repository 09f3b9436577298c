"""Read the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``; a
partitioned mart written by this package is read the same way. Columns are
selected by name so a partitioned layout (whose partition column moves to
the end) and a flat file give the same schema, and so that scans read only
the columns a query uses.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ridelens.schema import MART_COLUMNS, RAW_COLUMNS


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_ride_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The trip mart (fact table), one row per trip line of a loaded file."""
    return read_table(spark, folder, "ride_mart", MART_COLUMNS)


def read_mart_at(spark: SparkSession, location: str) -> DataFrame:
    """A mart stored at ``location`` (flat or partitioned by ride_date)."""
    return spark.read.parquet(location).select(*MART_COLUMNS)


def read_ride_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of delivered monthly CSV files, every field as text."""
    return read_table(spark, folder, "ride_landing", RAW_COLUMNS)


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery log: one row per delivered file version."""
    return read_table(spark, folder, "landing_files", ("file_name", "file_modified_at", "data_month"))


def read_load_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Entries written by load runs (started, committed, failed)."""
    return read_table(
        spark, folder, "load_journal", ("run_id", "file_name", "file_modified_at", "status", "logged_at", "detail")
    )


def read_panel_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Saved dashboard filter states to serve in batch."""
    return read_table(
        spark,
        folder,
        "panel_requests",
        ("request_id", "requested_at", "start_date", "end_date", "grain", "rider_types", "bike_types"),
    )
