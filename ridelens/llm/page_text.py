"""Extract the main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.block_labeller import Labeller, train
from ridelens.llm.html_blocks import read_blocks
from ridelens.llm.text_arrays import text_slices
from ridelens.sources.tables import read_table

TRAINING_PAGES = 200


def fit_labeller(pages: DataFrame, n_pages: int = TRAINING_PAGES) -> Labeller:
    """Train the block labeller with words from ``n_pages`` of the table's pages, a bounded sample."""
    sample = pages.select("html").filter("html is not null").limit(n_pages).collect()
    return train(sorted({block.text for row in sample for block in read_blocks(row.html)}))


def extract_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``text`` (blocks of main text with an empty line between them) and n_chars in place of ``html``.

    Null and empty pages, and pages without main text, give an empty text.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html", 1 << 20):
                blocks = [read_blocks(x or "") for x in part["html"].to_pylist()]
                texts = ["\n\n".join(b.text for b, main in zip(page, found, strict=True) if main)
                         for page, found in zip(blocks, labeller.label(blocks), strict=True)]
                sizes = pa.array(np.array([len(x) for x in texts], np.int64))
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], pa.array(texts, pa.string()), sizes], [*kept, "text", "n_chars"])

    schema = ", ".join([*[f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept], "text string, n_chars long"])
    return pages.select(*kept, "html").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages.select("page_id", "url", "html"), fit_labeller(pages)).select(
        "page_id", "url", F.col("text"), "n_chars")
