"""The load pipeline: land, stage, and merge deliveries into the date-partitioned mart.

Layers live under folders passed in by the caller:

- raw: delivered rows as text, partitioned by ``source_file`` and
  ``file_modified_at``; landing a delivery again rewrites only its own
  partition with the same rows, so it changes nothing;
- staging: typed and cleaned rows, partitioned the same way, with a
  quarantine table of unusable rows next to it, partitioned by file;
- mart: fact rows partitioned by ``ride_date``, ordered within a day by
  rider then bike type.

Merging a set of deliveries replaces every mart row of each delivered file
name, whatever its day, with the current delivery's fact rows; rows of other
files on the same days stay. Only days whose contents change are rewritten,
and days left without rows are dropped. The new contents of those days are
first written to a work folder, which cuts the lineage: the mart is never
overwritten while it is still being read. The merge is idempotent - a day's
new contents depend only on the rows of undelivered files on that day and on
the new fact rows - so a rerun, or a restart after a stop at any point,
ends in the same mart.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.plans import staging
from ridelens.session import ensure_checkpoint_folder
from ridelens.schema import MART_COLUMNS, MART_SCHEMA, RAW_SCHEMA, STAGED_COLUMNS

# Staging layer schema: the mart's types for shared columns plus the delivery time.
STAGED_SCHEMA = T.StructType(
    [
        MART_SCHEMA[c] if c in MART_SCHEMA.fieldNames() else RAW_SCHEMA[c]
        for c in STAGED_COLUMNS
    ]
)

# Order of rows within a day; the start time only spreads a large group of
# one day, rider and bike type over several output files.
MART_CLUSTER_KEYS = ("ride_date", "member_casual", "rideable_type")
MART_RANGE_KEYS = MART_CLUSTER_KEYS + ("started_at",)

# Upper bound of rows per written file, so no single file grows without limit.
MAX_RECORDS_PER_FILE = 5_000_000


def _overwrite_partitions(df: DataFrame, location: str, partition_cols) -> None:
    """Replace the partitions present in ``df`` and keep all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_cols)
        .parquet(location)
    )


# ---------------------------------------------------------------- raw and staging


def land_raw_files(raw: DataFrame, raw_location: str) -> None:
    """Write delivered rows, values untouched, into the raw layer.

    Rows are written from the tasks that read them, with no shuffle; each
    delivery's partition is replaced as a whole.
    """
    _overwrite_partitions(raw.select(*RAW_SCHEMA.fieldNames()), raw_location, ["source_file", "file_modified_at"])


def read_raw_layer(spark: SparkSession, raw_location: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(raw_location).select(*RAW_SCHEMA.fieldNames())


def stage_deliveries(raw: DataFrame, staging_location: str, quarantine_location: str) -> None:
    """Write staged rows and the quarantine table for the deliveries in ``raw``."""
    _overwrite_partitions(staging.staged_rows(raw), staging_location, ["source_file", "file_modified_at"])
    _overwrite_partitions(staging.quarantined_rows(raw), quarantine_location, ["source_file", "file_modified_at"])


def read_staging_layer(spark: SparkSession, staging_location: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(staging_location).select(*STAGED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_location: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(quarantine_location).select(*RAW_SCHEMA.fieldNames())


# ---------------------------------------------------------------- the mart


def clustered_for_mart(facts: DataFrame) -> DataFrame:
    """Range-partition and sort fact rows so each day's files are ordered by rider then bike type.

    Range partitioning on (day, rider, bike, start) splits a large day, and
    even a large rider/bike group within it, over several tasks, instead of
    sending a whole day to one task.
    """
    return facts.repartitionByRange(*MART_RANGE_KEYS).sortWithinPartitions(*MART_RANGE_KEYS)


def write_partitioned_mart(facts: DataFrame, location: str) -> None:
    """Write the mart as a new table: one partition per ride_date, replacing any earlier contents."""
    (
        clustered_for_mart(facts.select(*MART_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("ride_date")
        .parquet(location)
    )


def read_partitioned_mart(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(location).select(*MART_COLUMNS)


def partitioned_table(spark: SparkSession, prefix: str, location: str, schema: T.StructType, partition_col: str) -> str:
    """Register the Parquet folder at ``location`` in the session catalog; return the table name.

    The catalog table lets jobs overwrite single partitions with Spark's own
    partition overwrite, including partitions that end up with no rows.
    Dynamic partition overwrite and the file size bound are table options, so
    an overwrite replaces only the partitions it writes whatever the
    session's default mode is (``insertInto`` does not pass writer options on).
    Partitions are looked up on every call, as other sessions add some too.
    """
    name = prefix + hashlib.sha1(location.encode()).hexdigest()[:12]
    if not spark.catalog.tableExists(name):
        # Creates an empty table only where none exists yet.
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition_col).parquet(location)
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition_col
        )
        part_type = schema[partition_col].dataType.simpleString()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{partition_col}` {part_type}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', maxRecordsPerFile '{MAX_RECORDS_PER_FILE}') "
            f"PARTITIONED BY (`{partition_col}`) LOCATION '{location}'"
        )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def mart_table(spark: SparkSession, location: str) -> str:
    """The mart at ``location`` as a catalog table partitioned by ride_date."""
    return partitioned_table(spark, "ridelens_mart_", location, MART_SCHEMA, "ride_date")


def drop_partitions(spark: SparkSession, table: str, column: str, values) -> None:
    """Remove whole partitions by overwriting each with no rows (Spark removes its files)."""
    if not values:
        return
    schema = spark.table(table).schema
    empty = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name != column
    )
    for value in values:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = DATE'{value.isoformat()}') "
            f"SELECT {empty} WHERE false"
        )


# ---------------------------------------------------------------- merging deliveries


def delivered_names(raw: DataFrame) -> DataFrame:
    """File names delivered in ``raw``, flagged for a left join; the short list goes to the trips."""
    return F.broadcast(staging.current_deliveries(raw).select("source_file", F.lit(True).alias("replaced")))


def days_to_rewrite(mart: DataFrame, raw: DataFrame, facts: DataFrame | None = None, names=None) -> DataFrame:
    """(ride_date, rows_before, rows_after) for every day a merge of ``raw`` changes.

    A day changes when it holds a row of a delivered file (which is
    replaced) or receives a new fact row. Counts are per-day aggregates, so
    the final join is between small tables. When the delivered file
    ``names`` are given, the days are found first, by a filter on the file
    that reaches the Parquet scan, and only their partitions are counted.
    """
    facts = staging.build_fact_trips(raw) if facts is None else facts
    if names is None:
        old = mart.select("ride_date", "source_file").join(delivered_names(raw), "source_file", "left")
        replaced_flag = F.col("replaced")
    else:
        replaced_flag = F.when(F.col("source_file").isin(*names), F.lit(True))
        touched = mart.where(F.col("source_file").isin(*names)).select("ride_date").union(facts.select("ride_date"))
        days = [r.ride_date for r in touched.distinct().collect()]
        old = mart.where(F.col("ride_date").isin(*days)).select("ride_date", "source_file")
    before = old.groupBy("ride_date").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count(replaced_flag).alias("replaced_rows")
    )
    new = facts.groupBy("ride_date").agg(F.count(F.lit(1)).alias("new_rows"))
    both = before.join(new, "ride_date", "full")
    rows_before = F.coalesce(F.col("rows_before"), F.lit(0))
    replaced = F.coalesce(F.col("replaced_rows"), F.lit(0))
    added = F.coalesce(F.col("new_rows"), F.lit(0))
    return both.where((replaced > 0) | (added > 0)).select(
        "ride_date", rows_before.alias("rows_before"), (rows_before - replaced + added).alias("rows_after")
    )


def merged_mart(mart: DataFrame, raw: DataFrame) -> DataFrame:
    """The whole mart after merging ``raw``'s current deliveries (a lazy view)."""
    facts = staging.build_fact_trips(raw)
    kept = mart.join(delivered_names(raw), "source_file", "left_anti").select(*MART_COLUMNS)
    return kept.unionByName(facts)


@dataclass
class LoadResult:
    changed_days: DataFrame
    emptied_days: list


PLAN_SCHEMA = "at bigint, contents string, emptied array<date>"


def _plan_location(table: str, work_location: str) -> str:
    return posixpath.join(work_location, f"overwrite-{table}")


def _write_plan(spark: SparkSession, table: str, work_location: str, contents: str | None, emptied: list) -> None:
    """Append the overwrite that is due, or with no contents that none is."""
    row = [(time.time_ns(), contents, emptied)]
    plan = spark.createDataFrame(row, PLAN_SCHEMA)
    plan.coalesce(1).write.mode("append").parquet(_plan_location(table, work_location))


def finish_overwrite(
    spark: SparkSession, table: str, work_location: str, column: str = "ride_date", arrange=clustered_for_mart
) -> None:
    """Carry out the latest stored overwrite of ``table``, if it has not ended.

    Spark removes a partition's old files before it moves the new ones in. A
    job that stops in between leaves its contents and this plan behind, and
    the next one with the same work folder completes it before anything else.
    ``arrange`` deals the stored rows over the tasks that write them: files
    are read back in pieces of any size, so the order has to be made here.
    """
    location = _plan_location(table, work_location)
    spark.createDataFrame([], PLAN_SCHEMA).write.mode("ignore").parquet(location)
    plan = spark.read.parquet(location).orderBy(F.desc("at")).first()
    if plan is None or plan.contents is None:
        return
    schema = spark.table(table).schema
    rows = arrange(spark.read.schema(schema).parquet(plan.contents))
    rows.select(*schema.fieldNames()).write.insertInto(table, overwrite=True)
    drop_partitions(spark, table, column, plan.emptied)
    spark.catalog.refreshTable(table)
    _write_plan(spark, table, work_location, None, [])


def overwrite_partitions(
    spark: SparkSession, table: str, work_location: str, contents: str, emptied: list, column: str = "ride_date", arrange=clustered_for_mart
) -> None:
    """Replace the partitions of ``table`` that the rows stored at ``contents`` belong to, and drop the ``emptied`` ones."""
    _write_plan(spark, table, work_location, contents, emptied)
    finish_overwrite(spark, table, work_location, column, arrange)


def merge_deliveries(spark: SparkSession, mart_location: str, raw: DataFrame, work_location: str) -> LoadResult:
    """Merge the current deliveries in ``raw`` into the mart at ``mart_location``.

    ``raw`` holds delivered rows (raw layer schema). Steps: stage the
    current deliveries and write their quarantine next to the work folder's
    staging; find the days that change; write the new contents of those days
    to the work folder; overwrite exactly those days in the mart; drop days
    left empty.

    Two small lists pass through the driver: the delivered file names (one
    per delivered file) and the changed days (bounded by the calendar). As
    literal filters they let Spark prune mart partitions to the changed days
    and skip Parquet row groups of other files, so a load reads only what it
    rewrites.
    """
    ensure_checkpoint_folder(spark)
    run = posixpath.join(work_location, f"merge-{uuid.uuid4().hex}")
    delivered = [(r.source_file, r.file_modified_at) for r in staging.current_deliveries(raw).collect()]
    names = [name for name, _ in delivered]
    if not delivered:
        return LoadResult(spark.createDataFrame([], "ride_date date, rows_before bigint, rows_after bigint"), [])
    current = raw.where(_one_of_deliveries(delivered))
    stage_deliveries(current, posixpath.join(work_location, "staging"), posixpath.join(work_location, "quarantine"))
    staged = read_staging_layer(spark, posixpath.join(work_location, "staging")).where(
        _one_of_deliveries(delivered)
    )
    facts = staging.fact_rows(staged)

    table = mart_table(spark, mart_location)
    finish_overwrite(spark, table, work_location)
    mart = spark.table(table).select(*MART_COLUMNS)
    changed_location = posixpath.join(run, "changed_days")
    days_to_rewrite(mart, current, facts, names).write.parquet(changed_location)
    changed = spark.read.parquet(changed_location)
    days = [r.ride_date for r in changed.select("ride_date").collect()]

    kept = mart.where(F.col("ride_date").isin(*days)).where(~F.coalesce(F.col("source_file").isin(*names), F.lit(False)))
    # The new day contents are stored first, so the overwrite never reads the days it replaces.
    contents = posixpath.join(run, "contents")
    kept.unionByName(facts).write.parquet(contents)
    emptied = [r.ride_date for r in changed.where(F.col("rows_after") == 0).select("ride_date").collect()]
    overwrite_partitions(spark, table, work_location, contents, emptied)
    return LoadResult(changed, emptied)


def _one_of_deliveries(delivered) -> F.Column:
    """Literal predicate on (source_file, file_modified_at) that prunes delivery partitions."""
    out = F.lit(False)
    for name, modified in delivered:
        at = F.lit(modified.isoformat(sep=" ")).cast("timestamp_ntz")
        out = out | ((F.col("source_file") == F.lit(name)) & (F.col("file_modified_at") == at))
    return out


def run_batch_pipeline(spark: SparkSession, csv_paths, root: str) -> LoadResult:
    """Load delivered monthly CSV files through raw, staging and the mart under ``root``.

    The files are landed in ``root/raw`` (a repeated delivery rewrites only
    its own partition), the current delivery of every landed file name is
    staged and merged into ``root/mart`` (an empty mart when the folder does
    not exist yet).
    Loading the same files again changes nothing.
    """
    from ridelens.sources.csv_files import read_monthly_csv

    raw_location = posixpath.join(root, "raw")
    mart_location = posixpath.join(root, "mart")
    delivered = read_monthly_csv(spark, csv_paths)
    land_raw_files(delivered, raw_location)
    names = [r.source_file for r in delivered.select("source_file").distinct().collect()]
    landed = read_raw_layer(spark, raw_location).where(F.col("source_file").isin(*names))
    return merge_deliveries(spark, mart_location, landed, posixpath.join(root, "work"))


def load_reconciliation(mart: DataFrame, raw: DataFrame) -> DataFrame:
    """Row counts per delivered file across raw, staging, quarantine and the mart.

    ``new_mart_rows`` is what the file holds in the mart after a merge, which
    by construction equals its staged rows.
    """
    current = staging.current_delivery_rows(raw)
    counts = current.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(staging.start_is_valid()).alias("staged_rows"),
    )
    old = mart.join(delivered_names(raw).select("source_file"), "source_file", "left_semi").groupBy(
        "source_file"
    ).agg(F.count(F.lit(1)).alias("old_mart_rows"))
    out = counts.join(old, "source_file", "left")
    return out.select(
        "source_file",
        "raw_rows",
        "staged_rows",
        (F.col("raw_rows") - F.col("staged_rows")).alias("quarantined_rows"),
        F.coalesce(F.col("old_mart_rows"), F.lit(0)).alias("old_mart_rows"),
        F.col("staged_rows").alias("new_mart_rows"),
    )
