"""Load deliveries and keep daily counts current as delivered files stream in.

Delivered rows are read with Spark's file stream source: every new file in
the watched folder is read once, and the query's checkpoint records which
files were taken, so a restart neither skips nor repeats a file.

Loading (``start_delivery_load``): each micro-batch is first landed in a raw
layer partitioned by file, delivery and batch id, then the current delivery
of every file name the batch touched is merged into the mart from that raw
layer. A replayed batch rewrites only its own raw partition and the merge is
idempotent, so the sink is exactly-once in effect. Because the current
delivery is chosen from everything landed so far, a later delivery withdraws
the rows of an earlier one, and an older delivery arriving late changes
nothing.

Daily counts (``start_daily_counts``): a stateful streaming aggregation keeps
counts per delivery, day, rider and bike type; its state lives in the
checkpoint. The current view takes each file's latest delivery and sums over
files, so a re-delivery replaces the counts of the version it supersedes.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.columns import clean_text, parse_time_text, seconds_between
from ridelens.plans import load, staging
from ridelens.schema import RAW_COLUMNS, RAW_SCHEMA, ROLLUP_COLUMNS

COUNT_KEYS = ("source_file", "file_modified_at", "ride_date", "member_casual", "rideable_type")


def read_delivery_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger=None):
    """Stream delivered rows (raw layer schema) from Parquet files appearing in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the delivered rows of a stored table, be it a folder of Parquet files or a single one.

    A stream watches folders only, so a single file is picked by its name from
    the folder that holds it.
    """
    files = spark.read.schema(RAW_SCHEMA).parquet(location).inputFiles()
    if [posixpath.basename(f) for f in files] == [posixpath.basename(location)]:
        return read_delivery_stream(spark, posixpath.dirname(location), posixpath.basename(location))
    return read_delivery_stream(spark, location, "*")


# ---------------------------------------------------------------- loading


def land_batch(batch: DataFrame, batch_id: int, raw_location: str) -> None:
    """Write one micro-batch into the streaming raw layer, replacing any earlier attempt of it."""
    (
        batch.select(*RAW_COLUMNS)
        .withColumn("batch", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file", "file_modified_at", "batch")
        .parquet(raw_location)
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, mart_location: str, work_location: str) -> None:
    raw_location = posixpath.join(work_location, "stream_raw")
    land_batch(batch, batch_id, raw_location)
    touched = batch.select("source_file").distinct()
    landed = load.read_raw_layer(spark, raw_location).join(F.broadcast(touched), "source_file", "left_semi")
    load.merge_deliveries(spark, mart_location, landed, work_location)


def start_delivery_load(
    spark: SparkSession, deliveries: DataFrame, mart_location: str, work_location: str, checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that merges every arriving delivery into the mart."""
    writer = deliveries.writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(spark, batch, batch_id, mart_location, work_location)
    ).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- daily counts


def delivery_day_counts(deliveries: DataFrame) -> DataFrame:
    """Counts per delivery, day, rider and bike type; rows with an unusable start count under a NULL day.

    Keeping those rows (under a NULL day) makes every delivery visible, so a
    re-delivery whose rows are all unusable still supersedes its predecessor.
    """
    start = parse_time_text("started_at")
    duration = seconds_between(start, parse_time_text("ended_at"))
    rows = deliveries.select(
        "source_file",
        "file_modified_at",
        start.cast("date").alias("ride_date"),
        clean_text("member_casual").alias("member_casual"),
        clean_text("rideable_type").alias("rideable_type"),
        duration.alias("duration"),
    )
    return rows.groupBy(*COUNT_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration").alias("duration_sum"),
        F.count("duration").alias("duration_count"),
    )


def start_daily_counts(
    deliveries: DataFrame, counts_location: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stateful aggregation; each batch rewrites the (small) per-delivery count table."""
    writer = (
        delivery_day_counts(deliveries)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: batch.write.mode("overwrite").parquet(counts_location))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_counts(counts: DataFrame) -> DataFrame:
    """Daily counts by rider and bike type over each file's latest delivery."""
    latest = counts.join(staging.current_deliveries(counts), ["source_file", "file_modified_at"], "left_semi")
    return (
        latest.where(F.col("ride_date").isNotNull())
        .groupBy("ride_date", "member_casual", "rideable_type")
        .agg(
            F.sum("trips").cast("long").alias("trips"),
            F.sum("duration_sum").cast("long").alias("duration_sum"),
            F.sum("duration_count").cast("long").alias("duration_count"),
        )
        .select(*ROLLUP_COLUMNS)
    )
