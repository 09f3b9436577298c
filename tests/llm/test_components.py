"""Connected components against a plain search, with links in one partition and spread over many."""

import random

import pytest

from ridelens.llm.components import connected_components
from tests.llm.corpus import groups


@pytest.mark.parametrize("few", [1_000_000, 0])
def test_components_equal_a_plain_search(spark, few):
    draw = random.Random(5)
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(3, 3), (4, 5), (5, 4), (None, 4), (9, None)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(70)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), few).collect()
    real = [(a, b) for a, b in links if None not in (a, b) and a != b]
    assert {r.node: r.component for r in found} == groups({x for link in real for x in link}, real)
    assert len(found) == len({r.node for r in found})


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
