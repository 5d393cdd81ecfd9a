"""Small tables made up for the tests, odd rows included."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot int, size string, id string, label int"


@pytest.fixture(scope="session")
def words():
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdefghilmnorstu", k=rnd.randint(2, 9))) for _ in range(3000)]
    return lambda n, seed: random.Random(seed).choices(vocabulary, k=n)


@pytest.fixture(scope="session")
def texts(words):
    """Texts by document id: copies, near copies, a very long one, shared passages, junk, empty and null ones."""
    base = words(300, 1)
    passage = " ".join(words(60, 2))
    near = [w if i % 97 else "changed" for i, w in enumerate(base)]
    farther = [w if i % 60 else "again" for i, w in enumerate(near)]
    return {
        0: " ".join(base), 1: " ".join(near), 2: " ".join(farther), 3: " ".join(base).upper(), 4: None, 5: "", 6: " \n\t ",
        7: "one two", 8: "ONE  two", 9: " ".join(words(20_000, 3)), 10: f"{' '.join(words(40, 5))} {passage}",
        11: f"{' '.join(words(50, 6))} {passage} {' '.join(words(30, 7))}", 12: "ab" * 400, 13: "é" * 120 + "\U0001f600 end",
        14: " ".join(base), 15: "x", 16: "same line here again\n" * 30,
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """With columns named like the operators' own."""
    rows = [(i, t, None if i % 5 else "en", ["a", "b", None, "c"][i % 4], len(t or ""), 1, "s", None, i) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def odd_docs(docs):
    """The same with every row twice, and rows with null ids."""
    from pyspark.sql import functions as F

    return docs.union(docs).union(docs.limit(4).withColumn("doc_id", F.lit(None).cast("long")))


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")
