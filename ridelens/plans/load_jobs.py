"""Pipeline, rollup and quality jobs over the tables of a data folder.

Jobs that write layers put them in a fresh folder under the shared
checkpoint root of the session (``spark.checkpoint.dir``), so runs never
interfere, and return a DataFrame read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.filters import TripFilter
from ridelens.operators.measures import kpis
from ridelens.operators.filters import filter_trips
from ridelens.plans import journal, load, quality, rollup, staging
from ridelens.session import result_store, work_path
from ridelens.sources.tables import (
    read_landing_files,
    read_load_journal,
    read_ride_landing,
    read_ride_mart,
    table_path,
)


def fresh_work_folder(spark: SparkSession, job: str) -> str:
    return work_path(spark, "ridelens", f"{job}-{uuid.uuid4().hex}")


def mart_copy(spark: SparkSession, folder: str, work: str) -> str:
    """Write the folder's mart as a date-partitioned table in the work folder."""
    location = posixpath.join(work, "mart")
    load.write_partitioned_mart(read_ride_mart(spark, folder), location)
    return location


# ---------------------------------------------------------------- layers


def land_raw_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_folder(spark, "land")
    raw_location = posixpath.join(work, "raw")
    load.land_raw_files(read_ride_landing(spark, folder), raw_location)
    return load.read_raw_layer(spark, raw_location)


def _stage_all(spark: SparkSession, folder: str) -> tuple[str, str]:
    work = fresh_work_folder(spark, "stage")
    staging_location = posixpath.join(work, "staging")
    quarantine_location = posixpath.join(work, "quarantine")
    load.stage_deliveries(read_ride_landing(spark, folder), staging_location, quarantine_location)
    return staging_location, quarantine_location


def stage_trips_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    staging_location, _ = _stage_all(spark, folder)
    return load.read_staging_layer(spark, staging_location)


def quarantine_bad_starts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    _, quarantine_location = _stage_all(spark, folder)
    return load.read_quarantine(spark, quarantine_location)


def build_fact_trips_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return staging.build_fact_trips(read_ride_landing(spark, folder))


def write_partitioned_mart_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_folder(spark, "mart")
    return load.read_partitioned_mart(spark, mart_copy(spark, folder, work))


def _loaded_mart(spark: SparkSession, folder: str, work: str) -> tuple[str, load.LoadResult]:
    mart_location = mart_copy(spark, folder, work)
    result = load.merge_deliveries(spark, mart_location, read_ride_landing(spark, folder), work)
    return mart_location, result


def load_monthly_trips_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_folder(spark, "load")
    mart_location, _ = _loaded_mart(spark, folder, work)
    return load.read_partitioned_mart(spark, mart_location)


def mart_days_to_rewrite_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load.days_to_rewrite(read_ride_mart(spark, folder), read_ride_landing(spark, folder))


def load_reconciliation_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_reconciliation(read_ride_mart(spark, folder), read_ride_landing(spark, folder))


def resume_interrupted_load_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_folder(spark, "resume")
    mart_location = mart_copy(spark, folder, work)
    journal_location = posixpath.join(work, "journal")
    journal.write_journal_entries(read_load_journal(spark, folder), journal_location)
    return journal.resume_interrupted_load(
        spark,
        read_landing_files(spark, folder),
        read_ride_landing(spark, folder),
        journal_location,
        mart_location,
        work,
    )


# First quarter of 2025, reported after the new deliveries are loaded.
FIRST_QUARTER_2025 = TripFilter(dt.date(2025, 1, 1), dt.date(2025, 3, 31))


def refresh_dashboard_after_load_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_folder(spark, "refresh")
    mart_location, _ = _loaded_mart(spark, folder, work)
    return kpis(filter_trips(load.read_partitioned_mart(spark, mart_location), FIRST_QUARTER_2025))


# ---------------------------------------------------------------- rollup


def cached_rollup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily rollup of the folder's mart; trips are read only if the mart has changed since."""
    return rollup.cached_rollup(spark, table_path(folder, "ride_mart"), result_store(spark))


def refresh_rollup_after_load_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_work_folder(spark, "refresh-rollup")
    mart_location = mart_copy(spark, folder, work)
    rollup_location = posixpath.join(work, "rollup")
    rollup.store_rollup(rollup.daily_rollup(load.read_partitioned_mart(spark, mart_location)), rollup_location)
    result = load.merge_deliveries(spark, mart_location, read_ride_landing(spark, folder), work)
    rollup.refresh_rollup(spark, rollup_location, load.read_partitioned_mart(spark, mart_location), result)
    return rollup.read_rollup(spark, rollup_location)


# ---------------------------------------------------------------- quality


def landing_delivery_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery, profile the raw layer and store the report next to it."""
    work = fresh_work_folder(spark, "profile")
    raw_location, location = posixpath.join(work, "raw"), posixpath.join(work, "raw_profile")
    load.land_raw_files(read_ride_landing(spark, folder), raw_location)
    quality.landing_delivery_profile(load.read_raw_layer(spark, raw_location)).write.parquet(location)
    return spark.read.parquet(location)


def repeated_ride_ids_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_ride_ids(read_ride_mart(spark, folder))


def late_rows_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows_report(read_ride_landing(spark, folder), read_landing_files(spark, folder))


def category_value_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_value_audit(read_ride_landing(spark, folder))


def mart_partition_inventory_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mart_partition_inventory(read_ride_mart(spark, folder))


def duration_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duration_profile(read_ride_mart(spark, folder))
