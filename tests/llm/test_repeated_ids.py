"""One document of each group of similar ones stays, also where ids repeat or are missing. The texts are made up for the test."""

from ridelens.llm.ngram_join import distinct_documents


def test_copies_with_repeated_or_missing_ids_go(spark):
    text = {k: " ".join(f"{k}{n * 7919 % 1009}" for n in range(60)) for k in "abcd"}
    rows = [
        (1, text["a"], -1), (1, text["a"], -1), (1, text["b"], -1), (None, text["b"] + " end", -1),
        (None, text["c"], -1), (None, text["c"], -1), (2, text["d"], -1), (None, None, -1), (None, "", -1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `odd.name` int")
    found = distinct_documents(docs)
    assert found.columns == docs.columns
    kept = sorted((r.text or "")[:1] for r in found.collect())
    assert kept == ["", "", "a", "b", "c", "d"]


def test_the_smallest_of_unique_ids_stays(spark):
    text = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame([(9, text), (3, text + " end"), (5, "another text that has more than five words")], "doc_id long, text string")
    assert {r.doc_id for r in distinct_documents(docs).collect()} == {3, 5}
