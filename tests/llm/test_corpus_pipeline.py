"""The whole preparation of a small document table, stage by stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelens.llm.piece_encoding import decode_pieces, read_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int = 60) -> str:
    """Made-up words that no other seed gives."""
    return " ".join(f"w{seed}x{k * 7919 % 1009}" for k in range(n_words))


def rows_of_documents():
    texts = {k: prose(k) for k in range(1, 41)}
    texts[41] = texts[3]  # a copy
    texts[42] = texts[4] + " end"  # a near copy
    texts[43] = "too short"
    texts[44] = "again and again and " * 40
    texts[45] = None
    texts[46] = ""
    spread = "All rights of this made-up notice are reserved"
    for k in range(10, 30):
        texts[k] = f"{spread}\n{texts[k]}"
    return [(k, x, "en", f"site{k % 20}" if k % 7 else None, len(x or "")) for k, x in texts.items()]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage returns, each written and read again as the next one's input."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows_of_documents(), SCHEMA)
    out = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def test_stages_but_the_last_keep_the_columns(stages):
    for name in list(stages)[:-1]:
        assert stages[name].columns == stages["documents"].columns


def test_poor_documents_go_and_good_ones_stay(stages):
    kept = {r.doc_id for r in stages["quality_rules"].collect()}
    assert kept == set(range(1, 43))


def test_widespread_line_stays_once(stages):
    notice = stages["line_dedup"].filter(F.col("text").contains("made-up notice")).collect()
    assert [r.doc_id for r in notice] == [10]
    assert stages["line_dedup"].count() == 42


def test_one_document_of_each_group_stays(stages):
    kept = {r.doc_id for r in stages["near_duplicates"].collect()}
    assert kept == set(range(1, 41))


def test_encoded_documents_decode_to_the_mixed_texts(stages):
    mixed = stages["source_mix"].select("doc_id", "text").distinct()
    decoded = decode_pieces(stages["piece_encoding"].select("doc_id", "pieces"), read_model()).distinct()
    assert {tuple(r) for r in decoded.collect()} == {tuple(r) for r in mixed.collect()}
    assert stages["piece_encoding"].count() == stages["source_mix"].count()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
