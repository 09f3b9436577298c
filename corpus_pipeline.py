"""Prepare a document table for language-model training, one stage after the other.

Each stage gets what the stage before it kept and writes its result as Parquet
in the shared checkpoint folder, from where the next one reads it, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridelens.llm.line_dedup import documents_without_boilerplate
from ridelens.llm.ngram_join import distinct_documents
from ridelens.llm.piece_encoding import encode_corpus
from ridelens.llm.quality_rules import good_documents
from ridelens.llm.source_mix import mixed_corpus
from ridelens.llm.tables import read_documents
from ridelens.session import ensure_checkpoint_folder, work_path


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or are mostly lines common on their host."""
    ensure_checkpoint_folder(spark)
    return good_documents(docs)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sites carry; documents of nothing else go."""
    ensure_checkpoint_folder(spark)
    return documents_without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with mostly the same five-word shingles."""
    ensure_checkpoint_folder(spark)
    return distinct_documents(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources reach their target shares; one taken twice is two rows."""
    ensure_checkpoint_folder(spark)
    return mixed_corpus(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into the piece numbers that training reads."""
    ensure_checkpoint_folder(spark)
    return encode_corpus(docs)


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_by_source),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs, folder = read_documents(spark, sf_dir), work_path(spark, f"corpus-{uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
