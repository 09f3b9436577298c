"""Remove boilerplate lines that spread over many sites.

The number of different sites that carry a line is estimated by a HyperLogLog
sketch per line, which merges in map-side aggregation whatever the number of
copies. Only lines whose estimate lies near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tables import has_word, keeping_columns, read_documents

MIN_SITES = 10
SKETCH_BITS = 9
MARGIN = 0.25  # over five standard errors of a sketch of 2^9 registers


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id, site, content (hash of the whole text) and line (hash) of every line with a word, once per document."""
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), has_word), lambda line: F.xxhash64(line)))
    site = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    return docs.select("doc_id", site.alias("site"), F.xxhash64("text").alias("content"), F.explode(lines).alias("line"))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines carried by at least ``min_sites`` sites, with the smallest doc_id that has them as keeper.

    All documents count, copies too. Only lines that a single text carries stay
    however many sites copy it: that is a duplicate document and not boilerplate.
    """
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("keeper"),
        F.min("content").alias("first"), F.max("content").alias("last")).filter("first <> last").drop("first", "last")
    sketched = sketched.filter(F.col("sites") >= min_sites * (1 - MARGIN))
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = lines.join(sketched.filter(~sure).select("line", "keeper"), "line")
    exact = near.groupBy("line").agg(F.count_distinct("site").alias("sites"), F.min("keeper").alias("keeper"))
    return sketched.filter(sure).unionByName(exact.filter(F.col("sites") >= min_sites)).select("line", "keeper")


def remove_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without lines found on ``min_sites`` sites or more, and with n_removed_lines.

    The document with the smallest id keeps such a line, so that one copy of
    its words stays in the corpus. Line breaks of the other lines stay as they
    are; null texts stay null; n_chars follows the text where it exists. Rows
    that share a doc_id lose the same lines.
    """
    lines = document_lines(docs).checkpoint()
    lost = (
        lines.join(spread_lines(lines, min_sites), "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_lost"))
        .agg(F.collect_set("line").alias("_lines"))
    )
    parts = F.split("text", "\n")
    stays = F.filter(parts, lambda line: ~F.array_contains("_lines", F.xxhash64(line)))
    out = docs.join(lost, F.col("doc_id").eqNullSafe(F.col("_lost")), "left").withColumns({
        "n_removed_lines": F.when(F.col("_lines").isNull(), 0).otherwise(F.size(parts) - F.size(stays)).cast("long"),
        "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")),
    })
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns, "n_removed_lines")


def documents_without_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents without widespread lines; those that consisted of nothing else go."""
    left = (F.col("n_removed_lines") == 0) | has_word(F.col("text"))
    return keeping_columns(docs, lambda own: remove_spread_lines(own).filter(left))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without widespread lines, and the number of lines removed."""
    return remove_spread_lines(read_documents(spark, folder)).select("doc_id", "source", "text", "n_chars", "n_removed_lines")
