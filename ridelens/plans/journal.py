"""Load journal and resuming interrupted loads.

The journal holds one entry per (run_id, status): ``started`` when a run
begins, ``committed`` or ``failed`` when it ends. A delivery is done when a
``committed`` entry names exactly its (file_name, file_modified_at). The
current delivery of a file name is its latest one in the delivery log; each
current delivery that is not done is pending, whether its run never
started, was stopped or failed.

Resuming writes a ``started`` entry per pending delivery, merges them into
the mart, and writes a ``committed`` entry per delivery. The journal is
stored partitioned by (run_id, status) and each entry overwrites its own
partition, so repeating a step never duplicates an entry. Run ids are dealt
out and stored in the work folder before anything else, as entries with the
status ``planned``. A pending delivery that already has an open run (planned
or started, never ended) keeps that run id, so a restart after a stop at any
point finishes the same runs and ends in the same mart and journal.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.plans import load, staging

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_modified_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("detail", T.StringType()),
    ]
)
JOURNAL_COLUMNS = tuple(JOURNAL_SCHEMA.fieldNames())
TERMINAL_STATUSES = ("committed", "failed")


def write_journal_entries(entries: DataFrame, journal_location: str) -> None:
    """Add entries; an entry with the same (run_id, status) is replaced, never doubled."""
    (
        entries.select(*JOURNAL_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "status")
        .parquet(journal_location)
    )


def read_journal(spark: SparkSession, journal_location: str) -> DataFrame:
    return spark.read.schema(JOURNAL_SCHEMA).parquet(journal_location).select(*JOURNAL_COLUMNS)


def pending_deliveries(landing_files: DataFrame, journal: DataFrame) -> DataFrame:
    """(file_name, file_modified_at, run_id) of current deliveries not yet committed.

    Both inputs are small: one row per delivery and a few entries per run.
    """
    current = landing_files.groupBy("file_name").agg(F.max("file_modified_at").alias("file_modified_at"))
    committed = journal.where(F.col("status") == "committed").select("file_name", "file_modified_at")
    pending = current.join(committed, ["file_name", "file_modified_at"], "left_anti")
    runs = journal.groupBy("run_id", "file_name", "file_modified_at").agg(
        F.count_if(F.col("status").isin(*TERMINAL_STATUSES)).alias("ended")
    )
    open_runs = (
        runs.where(F.col("ended") == 0)
        .groupBy("file_name", "file_modified_at")
        .agg(F.max("run_id").alias("open_run"))
    )
    with_open = pending.join(open_runs, ["file_name", "file_modified_at"], "left")
    last_run = F.coalesce(journal.select(F.max("run_id")).scalar(), F.lit(0))
    order = Window.partitionBy(F.col("open_run").isNull()).orderBy("file_modified_at", "file_name")
    new_run = last_run + F.row_number().over(order)
    return with_open.select(
        "file_name", "file_modified_at", F.coalesce(F.col("open_run"), new_run).cast("long").alias("run_id")
    )


def _entries(pending: DataFrame, status: str) -> DataFrame:
    return pending.select(
        "run_id",
        "file_name",
        "file_modified_at",
        F.lit(status).alias("status"),
        F.localtimestamp().alias("logged_at"),
        F.lit(None).cast("string").alias("detail"),
    )


def delivery_row_counts(pending: DataFrame, raw: DataFrame) -> DataFrame:
    """Usable and unusable rows of each pending delivery; 0 and 0 when none arrived."""
    rows = raw.withColumnRenamed("source_file", "file_name").join(
        F.broadcast(pending.select("file_name", "file_modified_at")), ["file_name", "file_modified_at"], "left_semi"
    )
    counts = rows.groupBy("file_name", "file_modified_at").agg(
        F.count_if(staging.start_is_valid()).alias("staged_rows"),
        F.count_if(~staging.start_is_valid()).alias("quarantined_rows"),
    )
    out = pending.join(counts, ["file_name", "file_modified_at"], "left")
    return out.select(
        "file_name",
        "file_modified_at",
        F.coalesce(F.col("staged_rows"), F.lit(0)).alias("staged_rows"),
        F.coalesce(F.col("quarantined_rows"), F.lit(0)).alias("quarantined_rows"),
    )


def resume_interrupted_load(
    spark: SparkSession,
    landing_files: DataFrame,
    raw: DataFrame,
    journal_location: str,
    mart_location: str,
    work_location: str,
) -> DataFrame:
    """Load every pending delivery and journal it; return its row counts.

    ``raw`` holds delivered rows (raw layer schema). The pending list is
    written to the work folder first, so the journal entries written later
    cannot change which deliveries this run handles. A delivery whose rows
    have not landed yet gets no entry and stays pending.
    """
    run = uuid.uuid4().hex
    plan_location = posixpath.join(work_location, "planned-runs")
    spark.createDataFrame([], JOURNAL_SCHEMA).write.mode("ignore").parquet(plan_location)
    known = read_journal(spark, journal_location).unionByName(spark.read.schema(JOURNAL_SCHEMA).parquet(plan_location))
    pending_location = posixpath.join(work_location, f"pending-{run}")
    pending_deliveries(landing_files, known).write.parquet(pending_location)
    pending = spark.read.parquet(pending_location)
    # One file, so the plan is either stored whole or not at all.
    _entries(pending, "planned").coalesce(1).write.mode("append").parquet(plan_location)

    counts_location = posixpath.join(work_location, f"pending-counts-{run}")
    delivery_row_counts(pending, raw).write.parquet(counts_location)

    landed = spark.read.parquet(counts_location).where(F.col("staged_rows") + F.col("quarantined_rows") > 0)
    loaded = pending.join(landed, ["file_name", "file_modified_at"], "left_semi")
    write_journal_entries(_entries(loaded, "started"), journal_location)
    to_load = raw.join(
        pending.select(F.col("file_name").alias("source_file"), "file_modified_at"),
        ["source_file", "file_modified_at"],
        "left_semi",
    )
    load.merge_deliveries(spark, mart_location, to_load, work_location)
    write_journal_entries(_entries(loaded, "committed"), journal_location)
    return spark.read.parquet(counts_location)
