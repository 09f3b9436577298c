"""The piece model against the SentencePiece library, on texts made up for the test."""

import random

import pytest
import sentencepiece

from ridelens.llm.piece_encoding import read_model
from ridelens.llm.piece_model import MergeTable, PieceModel, boundary_states, marked


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_model())


@pytest.fixture
def merged(monkeypatch):
    """The number of words in each call that merges words side by side."""
    calls, encode = [], MergeTable.encode
    monkeypatch.setattr(MergeTable, "encode", lambda self, *words: calls.append(len(words[-1])) or encode(self, *words))
    return calls


def test_odd_texts_are_encoded_like_the_library_and_decoded(model):
    draw = random.Random(3)
    texts = ["".join(draw.choices(" \n\t▁abtheinER.éü日🙂0  ", k=draw.randrange(90))) for _ in range(3000)]
    texts += ["", " ", "a" * 64, "a" * 65, "the" * 400, " " * 300, "\x00\r\n"]
    pieces = model.encode(texts)
    assert pieces.to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=read_model()).encode(texts)
    assert model.decode(pieces) == [x.replace("▁", " ") for x in texts]
    assert model.encode([]).to_pylist() == []


def test_each_word_of_many_texts_is_merged_once(model, merged):
    texts = [f"many words come again in text{n % 7}" for n in range(500)]
    model.encode(texts)
    assert merged == [len({word for text in texts for word in text.split()})]


def test_words_of_many_stretches_are_merged_together(model, merged):
    draw = random.Random(5)
    text = " ".join("".join(draw.choices("aehinorst", k=draw.randrange(1, 12))) for _ in range(4000))
    whole, size, reach = marked(text), 500, model.reach
    parts = []
    for a in range(0, len(whole), size):
        b, low = min(a + size, len(whole)), max(0, a - reach)
        parts.append((whole[low : b + reach], a - low, b - low))
    states = boundary_states([model.transfer(*x) for x in parts])
    found = model.trace_all((*x, *ends) for x, ends in zip(parts, states, strict=True))
    assert len(merged) == 1 and len(found) == len(parts) > 40
    assert found.flatten().to_pylist() == model.encode([text])[0].as_py()
