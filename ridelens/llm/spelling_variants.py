"""Find words that differ by one letter and name the form that each word most likely stands for.

Two words within one edit share the first half of their letters or, if the
edit lies there, the second half. So words are grouped by either half, and
only the other halves of a group are compared. These are scanned in sorted
order: what was worked out for a word's first letters holds for the next word
as far as the two agree, and where no word of the group is within one edit of
such a beginning, all words that share it are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# All characters but A to Z, a to z and À to ÿ. Java matches [^A-Za-zÀ-ÿ], which means the same, about eight times slower.
NO_LETTERS = r"[\x00-@\[-`{-¿Ā-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUP_LIMIT = 20_000  # words that one task compares with all words of their group
OUTPUT_ROWS = 20_000


def letter_runs(text: str = "text") -> F.Column:
    """The maximal runs of Latin letters of a text with A to Z in lower case, as an array; null text has none."""
    return F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), NO_LETTERS)


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """word and n: how often each word of enough letters stands in all texts, if often enough."""
    words = docs.select(F.explode(letter_runs()).alias("word")).filter(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def near_halves(halves: list[str], size: int) -> Iterator[tuple[int, int]]:
    """Places of all pairs within one edit: a string of ``size`` letters, and one of as many or one more.

    ``halves`` are sorted and have ``size`` or ``size + 1`` letters. For every
    length of the current string's beginning, ``rows`` keeps the band of the
    edit matrix of each string asked for: the edits up to as many of its
    letters, and up to one letter less. Strings beyond one edit are left out.
    """
    rows: list[list[tuple[int, str, int, int]]] = [[(n, x, 0, 2) for n, x in enumerate(halves) if len(x) == size]]
    before = ""
    for place, half in enumerate(halves):
        del rows[len(commonprefix((before, half))) + 1 :]
        before = half
        while rows[-1] and len(rows) <= len(half):
            at = len(rows) - 1
            letter, row = half[at], []
            for n, asked, even, behind in rows[-1]:
                one_less = min(even + 1, behind + (asked[at - 1] != letter) if at else 2)
                even = even + (asked[at] != letter) if at < size else 2
                if even < 2 or one_less < 2:
                    row.append((n, asked, even, one_less))
            rows.append(row)
        if len(rows) > len(half):
            for n, _, even, one_less in rows[-1]:
                if (even if len(half) == size else one_less) == 1:
                    yield n, place


def halves_to_compare(words: DataFrame, min_letters: int) -> DataFrame:
    """Each word under the halves it can share with a near word: one as short as the pair's shorter word, or one letter longer.

    Columns: part (what is shared, and by words of which length), half (the
    other letters), first (whether the shared half is the first), size (letters
    of the other half of the shorter words), word, n, slice and asks. A word of
    a large group is in all slices of it and is asked for in one.
    """
    letters = F.length("word")
    roles = words.select("*", F.explode(F.array(letters, letters - 1)).alias("short")).filter(F.col("short") >= min_letters)
    head = F.floor(F.col("short") / 2).cast("int")
    tail = F.col("short") - head
    sides = F.array(
        F.struct(F.lit(True).alias("first"), tail.alias("size"), F.left("word", head).alias("shared"),
                 F.substr("word", head + 1).alias("half")),
        F.struct(F.lit(False).alias("first"), head.alias("size"), F.right("word", tail).alias("shared"),
                 F.left("word", letters - tail).alias("half")),
    )
    placed = roles.select("word", "n", "short", F.inline(sides)).withColumn(
        "part", F.concat_ws(" ", F.col("first").cast("string"), F.col("short").cast("string"), "shared")).drop("shared")
    sizes = placed.groupBy("part").agg(F.count("*").alias("words")).filter("words > 1")
    slices = F.ceil(F.col("words") / GROUP_LIMIT).cast("int")
    spread = placed.join(sizes, "part").withColumn("own", F.pmod(F.xxhash64("word"), slices))
    return spread.select("*", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice")).select(
        "part", "slice", "half", "first", "size", "word", "n", (F.col("slice") == F.col("own")).alias("asks"))


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """All ordered pairs of words that one inserted, deleted or replaced letter turns into each other: word, near, near_n."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, str, int]] = []
        group: list[dict] = []

        def pairs() -> None:
            size, first = group[0]["size"], group[0]["first"]
            for n, place in near_halves([x["half"] for x in group], size):
                a, b = group[n], group[place]
                longer = len(b["half"]) > size
                # Words that share both halves but for a letter in the middle were met by their first half.
                if a["asks"] and (first or not (longer and b["half"].startswith(a["half"]))):
                    found.append((a["word"], b["word"], b["n"]))
                    if longer:
                        found.append((b["word"], a["word"], a["n"]))

        def full(limit: int) -> Iterator[pa.RecordBatch]:
            if len(found) > limit:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["word", "near", "near_n"])
                found.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if group and (row["part"], row["slice"]) != (group[0]["part"], group[0]["slice"]):
                    pairs()
                    group.clear()
                    yield from full(OUTPUT_ROWS)
                group.append(row)
        if group:
            pairs()
        yield from full(0)

    keys = ["part", "slice"]
    placed = halves_to_compare(words, min_letters).repartition(*keys).sortWithinPartitions(*keys, "half")
    return placed.mapInArrow(compare, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the last word that each word's chain of forms leads to. ``forms`` has no circles."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")


def group_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The spelling variants among the words of all texts.

    Words are runs of Latin letters, A to Z in lower case, with at least
    ``min_letters`` letters and ``min_count`` occurrences; null texts have none,
    and repeated rows count again. Returns for each word:

    - n: its occurrences; n_near: how many words are within one edit of it;
    - form and form_n: the most frequent of these (ties: the smallest by code
      point), if at least ``times`` as frequent as the word, else null;
    - root: where the forms lead to in the end, or the word itself.

    ``times`` must exceed 1, so that forms never lead back.
    """
    words = count_words(docs, min_letters, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rank")).withColumn(
        "form", F.when(F.col("form_n") >= times * F.col("n"), F.col("best.word"))).checkpoint()
    roots = follow_forms(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n"))
