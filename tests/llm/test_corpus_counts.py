"""Corpus totals of hashed items, with few and with many blocks."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm.corpus_counts import ask, ask_as_teams, block_totals, count_over_corpus, pack_blocks, unpack_docs
from ridelens.llm.text_arrays import word_hashes


def word_items(docs):
    hashes, counts = np.unique(word_hashes(docs)[0], return_counts=True)
    return hashes, np.stack([counts, counts * 2])


def how_many(hashes, totals):
    return [len(hashes), int(totals[1].sum())]


def word_blocks(spark, n_blocks):
    """Texts of 200 words, one in each block; a third of all words are the same one."""
    texts = [" ".join("common" if k % 3 == 0 else f"w{(n * 31 + k * k) % 997}" for k in range(200)) for n in range(n_blocks)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    return texts, pack_blocks(docs, 500)


@pytest.mark.parametrize("fan_out", [100, 5, 3])
def test_totals_are_those_of_the_whole_corpus(spark, fan_out):
    """Forty blocks in one step, in teams, and in teams of teams."""
    texts, blocks = word_blocks(spark, 40)
    assert blocks.count() == 40
    seen = collections.Counter(w for t in texts for w in t.split())
    rows = count_over_corpus(blocks, word_items, how_many, fan_out).collect()
    summaries = {x.part: tuple(x.summary) for r in rows for x in r.answers}
    assert tuple(map(sum, zip(*summaries.values(), strict=True))) == (len(seen), 2 * sum(seen.values()))
    assert all(len(r.answers) <= fan_out for r in rows)
    for r in rows:
        docs = unpack_docs(r.docs)
        words = sorted({w for t in docs["text"].to_pylist() for w in t.split()})
        totals = block_totals(r.answers, 2)
        assert sorted(totals[0].tolist()) == sorted(seen[w] for w in words) and (totals[1] == 2 * totals[0]).all()


def test_messages_grow_in_step_with_the_blocks(spark):
    """Ten times the blocks send about ten times the messages, by themselves and as teams."""
    fan_out, sent = 4, {}
    for n_blocks in (16, 160):
        asked = ask(word_blocks(spark, n_blocks)[1], word_items, fan_out)
        teams = asked.withColumn("team", F.pmod(F.xxhash64("block"), F.lit(n_blocks // fan_out)))
        sent[n_blocks] = asked.count(), ask_as_teams(teams, fan_out, fan_out).count()
    assert sent[16][0] == 16 * fan_out
    assert all(many <= 11 * few for few, many in zip(sent[16], sent[160], strict=True))
