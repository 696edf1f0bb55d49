"""Rows that every operator must cope with.  All texts are made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, score string, kept string, host string, token_ids string, row string, overlap string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs, with extra columns whose names clash."""

    def build(pairs):
        return spark.createDataFrame([(i, t, "s", "k", "h", "t", "r", "o") for i, t in pairs], SCHEMA)

    return build


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "word " * 40_000), (5, "word " * 40_000), (None, "no id"), (None, None), (6, "é ß \u0000 😀 ñ"), (7, "x" * 100_000)]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)
