"""Mix the sources of a corpus to target weights by hash thresholds.

Every document has a fixed place on a hash line. A source's target is met by
taking all of its documents some whole number of times, and once more those
that lie below a threshold on the line. The threshold is found from
histograms: words are summed by source and hash bucket, the bucket in which
the budget runs out is split into finer buckets, and so on. No rows are
sorted, a source of any size is spread over all its buckets, and a rerun
takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.tables import count_words, read_documents

LEVEL_BITS = 12
LEVELS = 3
MAX_COPIES = 3


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the words of all sources among them by weight.

    ``sized`` has source and size. Sources take the weights in turn, in code
    point order with null last. A target stops at ``max_copies`` times its
    source's size and the excess goes to the others by weight. With ``t``
    the words shared per unit of weight, targets are ``min(t * weight, cap)``;
    sources reach their caps in the order of cap per weight, which gives ``t``
    from running sums. Returns source, source_size, target; one row a source.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_room = everything.orderBy("room", F.col("source").asc_nulls_last())
    upward = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)).cast("array<double>"),
                                           ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", (F.col("source_size") * max_copies).cast("double"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("per_weight", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upward), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        # Once no cap is passed, every later source gives the same or less.
        .withColumn("per_weight", F.max(F.when(F.col("per_weight") <= F.col("room"), F.col("per_weight"))).over(everything))
    )
    return sources.select("source", "source_size", F.least("cap", F.col("per_weight") * F.col("weight")).alias("target"))


def mix_documents(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Decide how often each document is taken.

    ``sized`` has doc_id, source and size (null size counts as 0); ``targets``
    is the result of ``source_targets`` or has the same columns. Returns the
    columns of ``sized`` with source_size, target and copies. Rows with the
    same doc_id share a place on the line and are taken alike. The words taken
    from a source differ from its target by half of what lies in one finest
    bucket at most, in practice by half a document.
    """
    names = sized.columns
    place = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 64 - LEVEL_BITS * LEVELS)
    mask = (1 << LEVEL_BITS) - 1
    steps = [f"_b{k}" for k in range(LEVELS)]
    placed = sized.withColumns({"_key": _source_key("source"), "_place": place}).withColumns(
        {b: F.shiftright("_place", LEVEL_BITS * (LEVELS - 1 - k)).bitwiseAND(mask) for k, b in enumerate(steps)}
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budget = targets.select(
        _source_key("source").alias("_key"), "source_size", "target", whole.alias("_whole"),
        (F.col("target") - whole * F.col("source_size")).alias("_rest"),
    )
    edge, inside, coarse = budget.select("_key", "_rest"), placed, None
    for k, bucket in enumerate(steps):
        sums = inside.groupBy("_key", *steps[: k + 1]).agg(F.sum("size").alias("_words"))
        coarse = coarse or sums.select("_key", "_b0")
        before = F.sum("_words").over(Window.partitionBy("_key").orderBy(bucket)) - F.col("_words")
        reached = sums.join(edge, ["_key", *steps[:k]]).withColumn("_before", before).filter("_before + _words > _rest")
        edge = reached.groupBy("_key", *steps[:k]).agg(
            F.min(bucket).alias(bucket),
            F.min_by(F.col("_rest") - F.col("_before"), bucket).alias("_rest"),
            F.min_by("_words", bucket).alias("_words"),
        )
        last = edge
        edge = edge.drop("_words")
        inside = placed.join(edge.drop("_rest"), ["_key", *steps[: k + 1]], "left_semi")
    threshold = F.when(F.col("_rest") * 2 >= F.col("_words"), 1).otherwise(0)
    for k, bucket in enumerate(steps):
        threshold = threshold + F.shiftleft(F.col(bucket).cast("long"), LEVEL_BITS * (LEVELS - 1 - k))
    cuts = budget.drop("_rest").join(last.select("_key", threshold.alias("_cut")), "_key", "left")
    # One row a source and first bucket: a large source then meets its threshold in many tasks.
    return placed.join(coarse.join(cuts, "_key"), ["_key", "_b0"]).select(
        *names, "source_size", "target",
        (F.col("_whole") + F.when(F.col("_place") < F.col("_cut"), 1).otherwise(0)).cast("int").alias("copies"),
    )


def _source_key(name: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source and word count of every document, kept in the shared checkpoint folder so texts are read once."""
    return docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The documents that a mix takes, each as often as it is taken, in the columns of ``docs``."""
    sized = sized_documents(docs)
    taken = mix_documents(sized, source_targets(sized)).filter("copies > 0").select(
        F.col("doc_id").alias("_taken"), "copies").groupBy("_taken").agg(F.max("copies").alias("_copies"))
    return (
        docs.join(taken, docs["doc_id"].eqNullSafe(taken["_taken"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select([docs[c] for c in docs.columns])
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    sized = sized_documents(read_documents(spark, folder))
    return mix_documents(sized, source_targets(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
