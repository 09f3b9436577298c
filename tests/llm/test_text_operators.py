"""Text operators against plain versions on a small made-up corpus."""

import collections
import hashlib
import math
import os
import zlib
from itertools import combinations, product

import pytest
import sentencepiece

from ridelens.llm import language_model, line_dedup, ngram_join, piece_encoding, quality_rules, repeat_removal, shard_packing, source_mix
from tests.llm.corpus import documents, groups, lower, made_up_texts, words

TEXTS = dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_language_model_beats_single_words_and_counts_exactly(docs):
    found = by_id(language_model.score_texts(docs))
    tokens = {i: [*words(lower(t)), "\n"] for i, t in TEXTS.items()}
    seen = collections.Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    size = sum(seen.values())
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (size + 0.1 * (len(seen) + 1))) for w in ws)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), size)
        assert row.base_score == pytest.approx(base) and row.score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_shards_are_even_and_keep_copies_together(docs):
    rows = shard_packing.pack_documents(docs, 5).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert set(shards) == set(range(5))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert len({r.shard for r in rows if r.doc_id in (0, 1)}) == 1
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) <= max(1.2 * sum(sizes) / 5, max(r["size"] for r in rows))


def test_mix_meets_its_targets(docs):
    sized = source_mix.sized_documents(docs)
    rows = source_mix.mix_documents(sized, source_mix.source_targets(sized)).collect()
    total, largest = sum(len(words(t)) for t in TEXTS.values()), max(len(words(t)) for t in TEXTS.values())
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(total)
    for name, r in sources.items():
        taken = sum(x["size"] * x.copies for x in rows if x.source == name)
        assert abs(taken - r.target) <= largest and r.target <= 3 * r.source_size
    assert max(r.copies for r in rows) <= 3


@pytest.mark.parametrize("common", [20_000, 2])
def test_repeated_passages_go(docs, common, monkeypatch):
    monkeypatch.setattr(repeat_removal, "COMMON", common)
    seen, found = set(), by_id(repeat_removal.remove_repeats(docs))
    for i, text in TEXTS.items():
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        assert bytes(found[i].kept) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        assert found[i].n_spans == sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))


def test_similar_documents_share_a_component(docs):
    sets = {}
    for i, t in TEXTS.items():
        w = words(lower(t))
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected, found = groups(sets, links), by_id(ngram_join.link_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_lines_found_on_many_sites_stay_once(docs):
    found = by_id(line_dedup.remove_spread_lines(docs, min_sites=10))
    notice = "Subscribe to our letter, it is free."
    assert [i for i, r in sorted(found.items()) if notice in (r.text or "")] == [14]
    assert found[0].text == TEXTS[0] and found[44].text is None


def test_copies_count_for_their_own_sites(spark):
    """Two texts share a notice and have eight copies each, a third has twelve; every copy is on another site."""
    texts = ["Notice made up for the test\nfirst"] * 8 + ["second\nNotice made up for the test"] * 8 + ["A text\nof its own"] * 12
    rows = [(i, text, f"s{i}") for i, text in enumerate(texts)]
    found = by_id(line_dedup.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert [found[i].text for i in range(28)] == [texts[0], *["first"] * 7, *["second"] * 8, *texts[16:]]


def test_text_rules(docs):
    for i, row in by_id(quality_rules.judge_documents(docs)).items():
        text, found = TEXTS[i] or "", words(TEXTS[i])
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        counts = collections.Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if counts[w] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))


def test_only_a_large_share_of_a_host_makes_a_line_common(spark):
    """Sentences made up for the test: 60 texts have the same one, on a host of 60 texts and on one of 700."""
    sentence = "This quite ordinary sentence stands in many different texts of the host"
    own = ["".join(x) for x in product("abcdefghi", repeat=3)]
    texts = [(f"{sentence}\n{own[k]}" if k < 60 else own[k], host) for host, size in (("small", 60), ("large", 700)) for k in range(size)]
    rows = [(i, *x) for i, x in enumerate(texts)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    lost = {(r.source, r.kept) for r in judged.filter("doc_id between 1 and 59 or doc_id between 61 and 119").collect()}
    assert lost == {("small", False), ("large", True)}


def test_lines_common_on_a_host_are_cut_from_good_documents(spark):
    """Page furniture made up for the test, in 60 texts of one host."""
    own = [" ".join(f"{a}{b}{c}" for c in "abcdefghijkl") for a, b in product("abcdefgh", repeat=2)][:60]
    rows = [(i, f"{text}\n  Page {i} of the  ARCHIVE\n\nend {text[:2]}", "host", 0) for i, text in enumerate(own)]
    found = by_id(quality_rules.good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")))
    expected = {i: f"{text}\n\nend {text[:2]}" if i else rows[0][1] for i, text in enumerate(own)}
    assert {i: (r.text, r.n_chars) for i, r in found.items()} == {i: (text, len(text)) for i, text in expected.items()}


@pytest.mark.parametrize("stretch", [1 << 14, 70])
def test_pieces_equal_the_library(docs, stretch):
    model = piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_encoding.encode_texts(docs.select("doc_id", "text"), model, stretch)
    assert {i: r.pieces for i, r in by_id(encoded).items()} == {i: library.encode(t or "") for i, t in TEXTS.items()}
    decoded = by_id(piece_encoding.decode_pieces(encoded, model))
    assert all(decoded[i].text == (t or "").replace("▁", " ") for i, t in TEXTS.items())


def test_encoded_documents_carry_the_digest_of_their_decoded_text(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = by_id(piece_encoding.encoded_documents(spark, scratch))
    decoded = {i: (t or "").replace("▁", " ").encode() for i, t in TEXTS.items()}
    assert {i: r.text_digest for i, r in found.items()} == {i: hashlib.sha256(t).hexdigest() for i, t in decoded.items()}
    assert all(r.n_pieces == len(r.pieces) for r in found.values())


@pytest.mark.parametrize("run", [
    language_model.score_texts, lambda d: shard_packing.pack_documents(d, 4), source_mix.mixed_corpus, ngram_join.link_documents,
    repeat_removal.remove_repeats, line_dedup.remove_spread_lines, quality_rules.good_documents, piece_encoding.encode_corpus,
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, [])).count() == 0
