"""Reject poor documents by text rules and by how common their lines are.

Lines that many documents of one host carry are navigation, notices and other
page furniture. They are cut, and a document that has little else is rejected.
Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tables import WHITE_SPACE, has_word, keeping_columns, read_documents, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MAX_DOCS_PER_HOST = 50
MAX_PERCENT_PER_HOST = 10
MIN_KEPT_SHARE = 0.3


def text_rules(docs: DataFrame) -> DataFrame:
    """The rule figures of each whole text, beside the columns of ``docs``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words inside
    five-word windows that the text has twice or more) and base_failed (under
    ten words, or over a fifth of the words repeated). A null text counts as
    empty and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.col("_words")
    found = docs.withColumns({
        "_words": F.transform(split_words(text), lambda w: F.xxhash64(w)),
        "_lines": F.filter(F.split(text, "\n"), has_word),
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }).withColumns({
        "n_words": F.size(words).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(
            F.size(words) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])),
        ).otherwise(F.array().cast("array<bigint>")),
    })
    # Equal windows stand side by side once sorted; only texts that have any are sorted.
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.drop("_words", "_lines").withColumn(
        "_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered)
    ).drop("_windows")
    seen = F.col("_ordered")
    again = F.filter(seen, lambda x, i: (x.h == F.get(seen, i + 1).h) | (x.h == F.get(seen, i - 1).h))
    found = found.withColumn("_starts", F.sort_array(F.transform(again, lambda x: x.i))).drop("_ordered")
    starts = F.col("_starts")
    fresh = F.transform(starts, lambda p, i: F.coalesce(F.least(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts").withColumn(
        "base_failed", (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    )


def common_lines(docs: DataFrame, max_docs: int = MAX_DOCS_PER_HOST, max_percent: int = MAX_PERCENT_PER_HOST) -> DataFrame:
    """Where each document has lines that are common on its host.

    Lines count as equal whatever their letter case, digits and spacing. A
    line is common when over ``max_docs`` different texts of one source carry
    it, and over ``max_percent`` of all different texts there: on a large host
    many texts share an ordinary short sentence. Copies of a text count once,
    as they are duplicates and not page furniture. The document with the
    smallest id keeps the line. Returns doc_id, content (hash of the text) and
    places (positions of the lines in the text, from 0) for the texts that
    have any.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    texts = docs.filter("text is not null").select(
        "doc_id", F.xxhash64(source).alias("host"), F.xxhash64("text").alias("content"), "text")
    # Whole texts are brought to one form before they are split, which is faster than line by line.
    same = F.lower(F.regexp_replace(F.regexp_replace("text", r"[\x20\x09\x0B-\x0D]+", " "), "[0-9]+", "0"))
    lines = (
        texts.select("doc_id", "host", "content", F.posexplode(F.split(same, "\n")).alias("place", "line"))
        .filter(has_word(F.col("line")))
        .withColumn("line", F.xxhash64("host", F.trim("line")))
    )
    common = (
        lines.groupBy("line")
        .agg(F.count_distinct("content").alias("n_docs"), F.min("doc_id").alias("keeper"), F.min("host").alias("host"))
        .filter(F.col("n_docs") > max_docs)
        .join(texts.groupBy("host").agg(F.count_distinct("content").alias("n_texts")), "host")
        .filter(F.col("n_docs") * 100 > F.col("n_texts") * max_percent)
    )
    return (
        lines.select("doc_id", "content", "place", "line")
        .join(common.select("line", "keeper"), "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "content")
        .agg(F.collect_set("place").alias("places"))
    )


def judge_documents(docs: DataFrame, max_docs: int = MAX_DOCS_PER_HOST, max_percent: int = MAX_PERCENT_PER_HOST,
                    min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """``docs`` without lines common on their host, with the figures of ``text_rules``, removed_chars and the verdict ``kept``.

    The figures are those of the whole text. A document is kept if it passes
    the text rules and at least ``min_kept_share`` of its characters are not in
    lines common on its host. Line breaks of the other lines stay as they are;
    n_chars follows the text where it exists. An empty table gives an empty
    result.
    """
    lost = common_lines(docs, max_docs, max_percent).toDF("_lost", "_content", "_places")
    parts = F.split("text", "\n")
    stays = F.filter(parts, lambda line, i: ~F.array_contains("_places", i))
    # One comparison over both sides of the join: a separate condition on base_failed would be pushed
    # down through the steps of text_rules and repeat their expressions at every level.
    needed = F.when(F.col("base_failed"), F.col("word_chars") + 1).otherwise(F.col("word_chars") * min_kept_share)
    out = (
        text_rules(docs)
        .join(lost, F.col("doc_id").eqNullSafe(F.col("_lost")) & (F.xxhash64("text") == F.col("_content")), "left")
        .withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")))
        .withColumn("removed_chars", F.when(F.col("_places").isNull(), 0).otherwise(
            F.col("word_chars") - F.length(F.translate("text", WHITE_SPACE, ""))).cast("long"))
        .withColumn("kept", F.col("word_chars") - F.col("removed_chars") >= needed)
        .drop("_lost", "_content", "_places")
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without the lines common on their host."""
    return keeping_columns(docs, lambda own: judge_documents(own).filter("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures, verdict and the text without common lines for every document."""
    return judge_documents(read_documents(spark, folder).select("doc_id", "source", "text", "n_chars")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars",
        "text", "n_chars")
