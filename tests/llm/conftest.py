"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, length long, ids binary, print long, score double, file string, mask long"


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text) rows with further columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, 7, bytearray(b"x"), 1, 0.5, "f", 3) for i, t in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated and very long texts; null and repeated ids."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    return [(1, None), (2, ""), (3, "  \n "), (4, "one two three"), (4, "one two three"), (5, "one two three"), (None, "one two three"), (None, None), (6, long), (7, "ß é 漢字  x")]
