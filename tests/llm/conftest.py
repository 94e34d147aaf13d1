import pytest

#: Made-up texts: nulls, empty and blank ones, copies, odd characters and a long one.
ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "ababab ababa  aaa!!! \x1c tab\tend ",
    "Zeile eins\nZeile eins\n\nñandú 日本 🙂",
    "the same words over and over " * 40,
    "the same words over and over " * 40,
    "x" * 900,
    " ".join(f"word{i}" for i in range(5000)),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Documents with the odd texts and columns whose names clash with those that operators add."""
    rows = [(i, text, "clash", i) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string, score int")


@pytest.fixture(scope="session")
def texts(odd):
    return {r["doc_id"]: r["text"] or "" for r in odd.collect()}
