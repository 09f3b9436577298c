"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FEW_LINKS = 1_000_000  # 16 MB: one task ties them together sooner than many tasks could exchange them


def connected_components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has columns a and b. Returns node and component for all nodes
    that have a link to another one. Each round hangs every node's larger,
    then smaller, neighbours on the smallest one around; the links turn into
    one star per component within a few rounds. Up to ``few`` links stay in one
    partition, which needs no shuffle; more are spread over all tasks. Links
    with a null end are left out.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    gather = (lambda x: x.coalesce(1)) if links.count() <= few else (lambda x: x)
    links, before = gather(links), None
    while (state := _fingerprint(links)) != before:
        before = state
        both = gather(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        links = _hang(both, F.col("b") > F.col("a"), gather)
        links = gather(_hang(links, F.lit(True), gather).checkpoint())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _hang(links: DataFrame, which: Column, gather: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Link the chosen neighbours of each node, and the node, to the smallest of them all."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.join(lowest, "a").filter(which).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.select("a", F.col("low").alias("b"))
    return gather(moved.unionByName(own).filter("a > b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
