import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, word string"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with two more columns whose names the operators use for their own."""

    def make(texts):
        rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, None if t is None else len(t), "k", "w") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    """Null, empty, blank, wordless, one-word, repeated and very long texts, and two fully equal rows."""
    texts = [None, "", "  \n ", "!!! ???", "word", "same text twice over here", "same text twice over here", "é" * 50, prose(1), prose(2, 30_000)]
    docs = docs_of(texts)
    return docs.union(docs.where("doc_id = 8"))
