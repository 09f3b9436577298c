"""What a repeated delivery of a monthly file changes: rides added, removed or corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.schema import CSV_FIELDS
from ridelens.sources.tables import read_ride_landing

DELIVERY = ("source_file", "file_modified_at")
RIDE = (*DELIVERY, "ride_id")


def _sides(rows: DataFrame, *keys: str) -> DataFrame:
    """Which of two deliveries hold each group of rows: in_later, in_earlier."""
    return rows.groupBy(*keys).agg(F.bool_or("in_later").alias("in_later"), F.bool_or("in_earlier").alias("in_earlier"))


def _same_ride(other: DataFrame) -> list[Column]:
    """Join condition with a table that has the ride's keys under names with a leading underscore; NULL ids match."""
    return [F.col(c).eqNullSafe(other[f"_{c}"]) for c in RIDE]


def compared_rows(raw: DataFrame) -> DataFrame:
    """The distinct rows of each delivery that follows another one of its file, and of the one before it.

    ``in_later`` and ``in_earlier`` tell which of the two hold a row. Each row
    is looked at for its own delivery and for the next one, so deliveries are
    never joined with each other, and files delivered once drop out here. The
    short list of deliveries goes to the rows, which stay where they are read.
    """
    by_time = Window.partitionBy("source_file").orderBy("file_modified_at")
    deliveries = raw.select(*DELIVERY).distinct().select(
        *DELIVERY,
        F.lag("file_modified_at").over(by_time).isNotNull().alias("follows"),
        F.lead("file_modified_at").over(by_time).alias("next"),
    )
    sides = F.array(
        F.struct(F.when(F.col("follows"), F.col("file_modified_at")).alias("compared_at"), F.lit(True).alias("in_later")),
        F.struct(F.col("next").alias("compared_at"), F.lit(False).alias("in_later")),
    )
    rows = raw.join(F.broadcast(deliveries), list(DELIVERY)).select("source_file", *CSV_FIELDS, F.inline(sides)).where("compared_at is not null")
    rows = rows.withColumnRenamed("compared_at", "file_modified_at").withColumn("in_earlier", ~F.col("in_later"))
    return _sides(rows, *DELIVERY, *CSV_FIELDS)


def delivery_changes(raw: DataFrame) -> DataFrame:
    """One row per delivery and ride id whose distinct rows differ from those in the file's delivery before it.

    ``change`` is added, removed or changed; ``changed_columns`` names, for a
    changed ride, the columns whose set of values differs. Values compare as
    delivered, NULL among them, and rows without an id count as one ride.
    Order and repeats of rows do not matter.

    Rows are compared as groups of equal rows, then as groups of equal values,
    never as lists of one ride, so the many rows without an id need not fit
    into one task.
    """
    versions = compared_rows(raw)
    rides = versions.groupBy(*RIDE).agg(
        F.bool_or("in_later").alias("in_later"),
        F.bool_or("in_earlier").alias("in_earlier"),
        F.bool_or(F.col("in_later") != F.col("in_earlier")).alias("differs"),
    ).where("differs")
    change = F.when(~F.col("in_earlier"), "added").when(~F.col("in_later"), "removed").otherwise("changed")
    changes = rides.select(*RIDE, change.alias("change"))
    corrected = changes.where(F.col("change") == "changed").select(*[F.col(c).alias(f"_{c}") for c in RIDE])
    fields = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CSV_FIELDS if c != "ride_id"])
    values = versions.join(corrected, _same_ride(corrected), "left_semi").select(*RIDE, "in_later", "in_earlier", F.inline(fields))
    columns = (
        _sides(values, *RIDE, "column", "value")
        .where("in_later <> in_earlier")
        .groupBy(*[F.col(c).alias(f"_{c}") for c in RIDE])
        .agg(F.array_sort(F.collect_set("column")).alias("columns"))
    )
    listed = F.when(F.col("change") == "changed", F.coalesce("columns", F.array().cast("array<string>")))
    return changes.join(columns, _same_ride(columns), "left").select(*RIDE, "change", listed.alias("changed_columns"))


def delivery_changes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_changes(read_ride_landing(spark, folder))
