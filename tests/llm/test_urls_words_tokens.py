"""URL rules, spelling variants and token alignment against plain versions on made-up rows."""

import collections
import os
import random
import re
from itertools import product

import pytest
import sentencepiece
import tokenizers

from ridelens.llm import spelling_variants, token_alignment, url_rules
from tests.llm.corpus import documents, lower, made_up_texts

# Made-up URLs: odd ones first.
URLS = [None, "", "no scheme/net/", "://", "http://", "http://net", "http://NET/", "http://net?x=/a", "http://.net/a", "http://net./a",
        "http://a.net:80/", "HTTP://x.Example.NET/en/1?q#f", "http://example.net/en", "a://b://net/", "http://fr.org/fr/#x", "http://org/de/",
        "http://example.com/de/" + "x" * 5000, "http://notexample.com/de/", "http://ex\nample.net/\n"]
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("b.a.net", "/", "allow"), ("a.net", "/x/y", "allow"), ("a.net", "/x/", "block"), ("a.net", "/x/y/z", "block"),
         ("net", "/", "allow"), (None, "/", "block"), ("Org", "/", "block")]


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
    host, best = lower(host), None
    for (of, start), verdict in rules.items():
        if (host == of or host.endswith("." + of)) and path.startswith(start):
            best = max(best or (0,), (len(of) + len(start), len(of), of + start, verdict))
    return host, path, *(best[2:] if best else (None, "allow"))


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_url_rules_equal_a_search_through_all_rules(spark, ranges):
    draw = random.Random(3)
    hosts = [".".join(draw.choices(["a", "b", "example", "x-y"], k=draw.randint(0, 3)) + [draw.choice(["net", "org", "com"])]) for _ in range(300)]
    urls = [*URLS, *[f"http://{h}/{'/'.join(draw.choices('xyz', k=draw.randint(0, 4)))}" for h in hosts], *["http://a.net/x/y/q"] * 200]
    rules = {}
    for host, path, verdict in RULES:
        if host:
            rules[lower(host), path] = max(verdict, rules.get((lower(host), path), ""))
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert len(rows) == len(urls)


def test_url_rules_take_empty_tables_and_repeated_ids(spark):
    schema = "host string, path string, verdict string"
    none, pages = spark.createDataFrame([], schema), spark.createDataFrame([(None, "http://a.net/"), (1, None), (1, None)], "page_id long, url string")
    assert [r.verdict for r in url_rules.judge_urls(pages, none, "block").collect()] == ["block"] * 3
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(RULES, schema)).collect() == []


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


@pytest.mark.parametrize("limit", [3, 20_000])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling_variants, "GROUP_LIMIT", limit)
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(600)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    counts = {w: draw.choice([1, 2, 3, 4, 9, 30]) for w in sorted(words)}
    texts = [None, "", "12 ..", *[" ".join(w.upper() if "é" not in w else w for w in counts for _ in range(counts[w]) if len(w) % 3 == k) for k in range(3)]]
    counts = {w: n for w, n in counts.items() if len(w) > 4 and n > 2}
    rows = spelling_variants.group_variants(documents(spark, texts)).collect()
    around = collections.defaultdict(list)
    for a, b in product(counts, counts):
        if near(a, b):
            around[a].append(b)
    best = {w: min(around[w], key=lambda x: (-counts[x], x)) for w in around}
    forms = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    want = {(w, forms.get(w), root(w), n, len(around[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_letter_runs_end_at_every_other_character(spark):
    signs = [chr(n) for n in [*range(0x250), 0x2019, 0x212A, 0xD7FF, 0xE000, 0xFFFD, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF]]
    texts = [None, "", "...", "Ab", *signs, *(f"Ab{sign}Cd{sign}{sign}é" for sign in signs), "".join(signs)]
    runs = documents(spark, texts).select("text", spelling_variants.letter_runs().alias("runs"))
    assert "[^" not in runs._jdf.queryExecution().optimizedPlan().toString()  # a negated class is slow in Java
    for text, found in runs.collect():
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        assert found == re.split("[^A-Za-zÀ-ÿ]+", small)


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants.group_variants(documents(spark, [None, "", "once only"])).collect() == []


def test_token_alignment_equals_a_plain_walk_over_both_cuts(spark):
    byte_pairs, pieces = (token_alignment.read_tokenizer(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    texts = [*made_up_texts(), "<|endoftext|> <s>", "taken ▁ for a space", " " * 150_000 + "long", "\x00\r\n tab\t", "日本 ñandú 🙂🙂"]
    rows = {r.doc_id: r for r in token_alignment.align_tokens(documents(spark, texts), byte_pairs, pieces).collect()}
    a_side = tokenizers.Tokenizer.from_str(byte_pairs.decode())
    a_side.encode_special_tokens = True
    b_side, letters = sentencepiece.SentencePieceProcessor(model_proto=pieces), token_alignment.byte_letters()

    def b_bytes(n):
        piece = b_side.id_to_piece(n)
        return bytes([int(piece[3:-1], 16)]) if b_side.is_byte(n) else piece.replace("▁", " ").encode()

    def spans(tokens):
        ends = list(_running(len(x) for _, x in tokens))
        return [(end - len(x), end, n) for end, (n, x) in zip(ends, tokens, strict=True)]

    found = {}
    for i, text in enumerate(texts):
        cut = a_side.encode(" " + (text or ""), add_special_tokens=False)
        a = [(n, bytes(letters[c] for c in t)) for n, t in zip(cut.ids, cut.tokens, strict=True)]
        b = [(n, b_bytes(n)) for n in b_side.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            found[i] = [], [], "", []
            continue
        a, b, links, at = spans(a), spans(b), [], 0
        for start, end, n in a:
            while b[at][1] <= start:
                at += 1
            links += [(n, m) for s, _, m in b[at : at + end - start] if s < end]
        shared = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = collections.defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            ends = iter(shared)
            now = next(ends)
            for _, end, n in tokens:
                if end > now:
                    now = next(ends)
                groups[now][side].append(str(n))
        found[i] = a, b, ";".join("|".join(map(",".join, groups[e])) for e in shared), links
    totals = collections.Counter(link for *_, links in found.values() for link in links)
    top = collections.Counter()
    for (_, m), n in totals.items():
        top[m] = max(top[m], n)
    for i, (a, b, groups, links) in found.items():
        want = (i, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links),
                sum(totals[x] == top[x[1]] for x in links), sum(totals[x] for x in links), groups)
        assert tuple(rows[i]) == want
    assert found[len(texts) - 4][0] == [] and found[len(texts) - 5][0] != []


def _running(sizes):
    total = 0
    for size in sizes:
        total += size
        yield total


def test_token_alignment_of_an_empty_table(spark):
    assert "TOKENIZER_DIR" in os.environ
    files = [token_alignment.read_tokenizer(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.align_tokens(documents(spark, []), *files).collect() == []
    assert [r.groups for r in token_alignment.align_tokens(documents(spark, [None, ""]), *files).collect()] == ["", ""]
