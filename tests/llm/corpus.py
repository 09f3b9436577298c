"""A small document table made up for the tests: copies, near copies, repeated passages, and odd rows."""

import random
import re

WORDS = [f"w{k}" for k in range(300)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc_count int, content string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(11)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    passage, notice = text(60), "Subscribe to our letter, it is free."
    base = text(150)
    texts = [base, base, *[" ".join(w if draw.random() > 0.01 else "edit" for w in base.split()) for _ in range(12)]]
    texts += [f"{text(40)}\n{passage}\n{notice}\n{text(30)}" for _ in range(30)]
    texts += [None, "", " \n\t ", "one", "two words", "Ünï ▁ code 🙂", "ab" * 900, "same line\n" * 40, text(3000), text(3000)]
    return texts


def documents(spark, texts=None):
    """The texts as a table whose further columns bear names that operators also use."""
    texts = made_up_texts() if texts is None else texts
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 14}", len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def groups(ids, links) -> dict:
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
