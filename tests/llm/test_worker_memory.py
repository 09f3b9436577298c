"""Python workers give memory back once a partition is done."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from ridelens.llm.ngram_join import shingle_documents
from ridelens.llm.worker_memory import release_memory


def held_megabytes(batches):
    """How much freed memory this worker still holds."""
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    for _ in batches:
        before = resident()
        release_memory()
        yield pa.RecordBatch.from_pydict({"held": [before - resident()]})


def test_idle_workers_hold_little_after_shingling(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(400)), lambda k: F.hex(F.xxhash64("id", k)))
    docs = spark.range(0, 4000, 1, 2).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    assert shingle_documents(docs, 5, 80).filter("n_shingles = 396").count() == 4000
    held = [x.held for x in spark.range(0, 64, 1, 64).mapInArrow(held_megabytes, "held double").collect()]
    assert max(held) < 12
