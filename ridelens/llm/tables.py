"""Read the text tables and share small column rules between the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import ensure_checkpoint_folder
from ridelens.sources.tables import read_table

WHITE_SPACE = " \t\n\u000b\f\r"
DOCUMENT_COLUMNS = ("doc_id", "source", "text", "n_chars")  # those that document steps read
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_folder(spark)
    return read_table(spark, folder, "documents")


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    bare = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def has_word(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE)) != ""


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` with the columns of ``docs`` only, whatever their names.

    Columns that document steps don't know get other names meanwhile, so that
    none is overwritten by a figure of the step with the same name.
    """
    away = {c: f"_kept_{n}" for n, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
    return step(docs.withColumnsRenamed(away)).select(*[F.col(away.get(c, f"`{c}`")).alias(c) for c in docs.columns])
