"""Made-up documents with every oddity that the operators promise to handle."""

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, `drop` string, `rank` int, block int"


def numbered(n, word="word", start=0):
    return " ".join(f"{word}{k}" for k in range(start, start + n))


def documents(spark, texts, **columns):
    """Rows numbered from 0 with these texts; the last columns have names that operators use inside."""
    rows = [(k, x, columns.get("lang", "en"), f"site{k}", None if x is None else len(x), "x", k, 0) for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls in every column, no text, one very long text, repeated rows."""
    long = numbered(30_000)
    rows = [
        (1, long, "en", "a", len(long), None, None, None), (2, None, None, None, None, None, None, None),
        (3, "", "en", "a", 0, "", 1, 1), (4, "!! 12 \n\n \t", "en", "b", 9, "", 1, 1),
        (5, "one line of plain words here", "en", "b", 28, "", 1, 1), (5, "one line of plain words here", "en", "b", 28, "", 1, 1),
        (None, "text of a row without an id", "en", "c", 27, "", 1, 1),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers():
    import os

    return os.environ["TOKENIZER_DIR"]
