"""Keep results that were computed from a stored table until that table changes.

A table's stamp sums up the names, sizes and times of its files, which a
listing gives without reading a row. A result is written to a folder of its
own and then entered in an index together with the stamp it was computed
under. The next call with the same stamp reads the result; any other stamp
leads to a new one. The entry comes last, so a result whose writing was
stopped is never read, and it can be computed again at any time.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "result string, source string, stamp string, location string, at bigint"


def table_stamp(spark: SparkSession, location: str) -> str:
    """A text that changes whenever a file of the Parquet table at ``location`` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(location)
        .select("path", "length", "modificationTime")
    )
    each = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    found = files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.sum(each).alias("mark")).first()
    return f"{found.files}-{found.bytes}-{found.mark}"


def stored_result(
    spark: SparkSession, store: str, result: str, source: str, write: Callable[[str], None]
) -> str:
    """The folder of ``result`` for the present state of the table at ``source``.

    ``write(folder)`` computes and writes the result; it is called only where
    the store has none for this state. Results of earlier states stay until
    the store's folder is cleared.
    """
    index_location = posixpath.join(store, "index")
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(index_location)
    stamp = table_stamp(spark, source)
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_location)
    entry = (
        index.where((F.col("result") == result) & (F.col("source") == source) & (F.col("stamp") == stamp))
        .orderBy(F.desc("at"))
        .first()
    )
    if entry is not None:
        return entry.location
    location = posixpath.join(store, f"{result}-{uuid.uuid4().hex}")
    write(location)
    row = [(result, source, stamp, location, time.time_ns())]
    spark.createDataFrame(row, INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(index_location)
    return location
