"""Read delivered monthly trip CSV files as raw rows.

Every field is read as text under a fixed header schema: nothing is
inferred, so a malformed value can never change a column's type or fail
the read, and cleaning is left to staging. Quoted fields may hold commas,
doubled quotes and line breaks, so records are parsed in multi-line mode.
Each row is tagged with the file it came from and the file's modification
time, which together name the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.schema import CSV_FIELDS, CSV_SCHEMA, RAW_COLUMNS


def read_monthly_csv(spark: SparkSession, paths) -> DataFrame:
    """Raw rows of the given CSV files (a path, a glob or a list of them)."""
    if isinstance(paths, str):
        paths = [paths]
    df = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(list(paths))
    )
    return df.select(
        *CSV_FIELDS,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified_at"),
    ).select(*RAW_COLUMNS)
