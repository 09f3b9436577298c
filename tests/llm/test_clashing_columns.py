"""Filtering stages hand on every input column, also those named like their own figures. The rows are made up for the test."""

import pytest

from ridelens.llm.line_dedup import documents_without_boilerplate
from ridelens.llm.quality_rules import good_documents


@pytest.mark.parametrize("stage", [good_documents, documents_without_boilerplate])
def test_columns_named_like_figures_stay(spark, stage):
    notice = "This notice stands on every site"
    texts = [f"{notice}\n" + " ".join(f"w{n}x{k}" for k in range(30)) for n in range(12)]
    rows = [(-7, "mine", n, text, f"s{n}", len(text), -1, "a.b") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "n_words int, kept string, doc_id long, text string, source string, n_chars long, n_removed_lines int, `odd.name` string")
    found = stage(docs)
    assert found.columns == docs.columns and found.schema["n_words"].dataType == docs.schema["n_words"].dataType
    found = found.collect()
    assert len(found) == 12
    assert {(r.n_words, r.kept, r.n_removed_lines, r["odd.name"]) for r in found} == {(-7, "mine", -1, "a.b")}
    assert all(r.n_chars == len(r.text) for r in found)
