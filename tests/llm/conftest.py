"""Small tables of made-up texts with the odd rows that real ones have."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, run long, label string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from {doc_id: text} or (doc_id, text) pairs, with extra columns whose names clash."""

    def make(texts) -> DataFrame:
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, text, "en", "ab"[(i or 0) % 2], None, 7, 7, "x") for i, text in pairs]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)

    return make


# Made-up prose for the tests.
WORDS = "the cat sat on a mat while rain fell over old stone roofs near the quiet harbour and nobody spoke".split()


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, short, repeated and very long texts, and some near copies."""
    long = " ".join(f"{word}{i % 97}" for i in range(3000) for word in WORDS[i % 7 :: 9])
    prose = " ".join(f"{word}{i}" for i in range(4) for word in WORDS)
    return {
        0: None,
        1: "",
        2: " \t\n",
        3: "one",
        4: "One",
        5: "o ne",
        6: prose,
        7: prose.replace("cat1", "dog1"),
        8: prose.upper(),
        9: prose + "\n",
        10: long,
        11: long + " end",
        12: "été “quoted” 日本語 text 😀 with a few more words",
        13: "a b c d",
        14: "a b c d e",
    }
