"""Judge URLs by rules for hosts and paths, nested rules included.

A host's labels in reverse order make a key under which a host and all its
subdomains lie side by side. So each rule covers one interval of the sorted
keys, intervals lie within each other or apart, and one pass over rules and
URLs in this order knows the rules in force from a stack.

The pass is split by ranges of keys. A range also gets the rules that began
before it and still hold at its first key: those for the hosts that this key
begins with.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.spelling_variants import LOWER, UPPER
from ridelens.llm.tables import read_table
from ridelens.session import ensure_checkpoint_folder

# Host, path and verdict of the rules for the crawled pages.
PAGE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


class PathRules:
    """The rules of one host, added in the order of their paths."""

    def __init__(self, key: str):
        self.key, self.paths, self.around, self.verdicts = key, [], [], []

    def place(self, path: str) -> int:
        """The rule with the longest path that ``path`` begins with, or -1."""
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.around[at]
        return at

    def add(self, path: str, verdict: str) -> None:
        if not self.paths or self.paths[-1] != path:  # a rule can arrive both from before a range and from within it
            self.around.append(self.place(path))
            self.paths.append(path)
            self.verdicts.append(verdict)


def url_parts(url: str = "url") -> list[Column]:
    """Host (A to Z in lower case) and path of a URL; both empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return [F.translate(host, UPPER, LOWER).alias("host"), path.alias("path")]


def host_key(host: str = "host") -> Column:
    """The labels of a host in reverse order, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def host_of(key: str) -> str:
    return ".".join(reversed(key[:-1].split(".")))


def sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge the URLs among rows sorted by range, key, kind (rules first) and path."""
    stack: list[PathRules] = []
    now = None
    for batch in batches:
        rows = zip(*[batch[x].to_pylist() for x in ("range", "key", "path", "rule_verdict")], strict=True)
        ids, hosts, paths, rules, verdicts = [], [], [], [], []
        for n, (part, key, path, rule_verdict) in enumerate(rows):
            if part != now:
                now = part
                stack.clear()
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule_verdict is not None:
                if not stack or stack[-1].key != key:
                    stack.append(PathRules(key))
                stack[-1].add(path, rule_verdict)
                continue
            length, rule, verdict = 0, None, default
            for level in stack:
                at = level.place(path)
                if at >= 0 and len(level.key) + len(level.paths[at]) >= length:
                    length, rule = len(level.key) + len(level.paths[at]), host_of(level.key) + level.paths[at]
                    verdict = level.verdicts[at]
            for column, value in zip((ids, hosts, paths, rules, verdicts), (n, host_of(key), path, rule, verdict), strict=True):
                column.append(value)
        columns = [batch["page_id"].take(pa.array(ids, pa.int64())), *[pa.array(x, pa.string()) for x in (hosts, paths, rules, verdicts)]]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. A rule fits its host and all its
    subdomains where the URL's path begins with the rule's. The rule with the
    longest text decides, of equally long ones that with the longer host;
    without one, ``rule`` is null and the verdict is ``default``. Of rules for
    the same host and path the alphabetically last verdict counts, so block
    beats allow; rules with a null are left out. A URL that is null or has no
    host fits no rule. Repeated rows are judged each.
    """
    ensure_checkpoint_folder(pages.sparkSession)
    id_type = pages.schema["page_id"].dataType.simpleString()
    wanted = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna().filter("host <> ''")
    known = wanted.groupBy(host_key().alias("key"), "path").agg(F.max("verdict").alias("rule_verdict"))
    urls = pages.select("page_id", *url_parts()).select(
        host_key().alias("key"), "path", F.lit(None).cast("string").alias("rule_verdict"), "page_id")
    mixed = known.withColumn("page_id", F.lit(None).cast(id_type)).unionByName(urls)
    # The last sort key spreads URLs that are all the same; rules come before URLs with the same key and path.
    spread = F.when(F.col("rule_verdict").isNull(), F.xxhash64("page_id").bitwiseAND((1 << 62) - 1)).otherwise(-1)
    placed = mixed.repartitionByRange("key", "path", spread).withColumn("range", F.spark_partition_id()).checkpoint()

    labels = F.split(F.rtrim(F.col("first_key"), F.lit(".")), r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    begun = placed.groupBy("range").agg(F.min("key").alias("first_key")).select("range", F.explode(outer).alias("key"))
    in_force = begun.join(known, "key").withColumn("page_id", F.lit(None).cast(id_type))
    rows = placed.unionByName(in_force).repartition("range").sortWithinPartitions(
        "range", "key", F.col("rule_verdict").isNull(), "path")
    return rows.mapInArrow(
        lambda batches: sweep(batches, default), f"page_id {id_type}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
