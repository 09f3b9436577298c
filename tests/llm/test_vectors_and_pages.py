"""Embedding links against all pairs in double precision, and page text on pages made up for the tests."""

import numpy as np
import pytest

from ridelens.llm.block_labeller import made_up_pages, train
from ridelens.llm.page_text import extract_text
from ridelens.llm.vector_links import STRIP, Tile, link_vectors, links, may_link
from tests.llm.corpus import groups


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 8))
    vectors = (centres[draw.integers(0, 20, 300)] + draw.normal(size=(300, 8)) * 0.35).astype(np.float32)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8]
    table = spark.createDataFrame(rows + [(900 + k, v, "x") for k, v in enumerate(odd)], "vec_id long, embedding array<float>, copies string")
    units = np.array([v for _, v, _ in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    group = groups(range(len(rows)), np.argwhere(linked).tolist())
    expected = {i: (int(linked[i].sum()), group[i]) for i in group} | {900 + k: (0, 900 + k) for k in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table, tile=60).collect()} == expected


@pytest.mark.parametrize("width", [1, 2, 64, 1500])
def test_only_vectors_near_another_one_are_compared_in_full(width):
    draw = np.random.default_rng(width)
    vectors = draw.normal(size=(STRIP + 90, width))
    vectors[:20] = vectors[-20:] * 1e-9 + draw.normal(size=(20, width)) * 1e-10
    vectors[20:24] = np.eye(1, width) * 3
    one, other = Tile(vectors), Tile(vectors[300:])
    for a, b in ((one, one), (one, other), (other, one)):
        linked = a.units @ b.units.T >= 0.9
        found = links(a, b, 0.9)
        if a is b:
            np.fill_diagonal(linked, False)
            np.fill_diagonal(found, False)
        assert (found == linked).all()
        compared = np.concatenate([may_link(a, slice(low, low + STRIP), b, 0.9) for low in range(0, len(a.codes), STRIP)])
        assert set(np.flatnonzero(linked.any(axis=1))) <= set(compared)
        if width == 64 and a is b:
            assert len(compared) < 60


def test_main_text_of_pages(spark):
    texts = ["the quick brown fox jumps over the lazy dog again and again.", "A short note", "some more words stand here, for now."]
    model = train(texts, pages=900)
    pages = made_up_pages(texts, 200, np.random.default_rng(3))
    found = model.label([blocks for blocks, _ in pages])
    assert np.mean(np.concatenate(found) == np.concatenate([answer > 0 for _, answer in pages])) > 0.97
    page = (
        "<title>T</title><nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div><article>"
        "<h1>Big &amp; small</h1><p>First\n  part of it, with <b>bold</b> words.<p>Second part.<div class=advert>Buy</div></article>"
        "<section class=comments><p>Nice post!</p></section><script>var a='<p>no</p>'</script><footer>&copy; us</footer>"
    )
    rows = [(1, page, "kept"), (2, None, None), (3, "", "x"), (4, "<", "x")]
    out = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, note string"), model).collect()}
    assert out[1].text == "Big & small\n\nFirst part of it, with bold words.\n\nSecond part." and out[1].note == "kept"
    assert out[2].text == out[3].text == "" and out[1].n_chars == len(out[1].text)
