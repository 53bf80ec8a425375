"""Rows for the training-data operators: small tables with everything odd in them."""

from __future__ import annotations

import os

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, ids string, part int, kind string, "
          "fingerprint string, n_tokens string, root string, kept string, row string, mask string, bits string")

PROSE = ("The committee met on a Tuesday in the old town hall and talked for hours about the bridge. "
         "Nobody from the river side had been asked, which is why the plan of the engineers was sent back.")


def rows(texts: dict | list) -> list[tuple]:
    """Rows of ``SCHEMA``; the last columns only share their names with columns of the operators."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return [(k, t, None, "s", None if t is None else len(t), *["x", 7, *["x"] * 8]) for k, t in pairs]


#: Null keys and texts, empty and blank texts, repeated rows and keys, a very long text, other scripts.
ODD = [
    (None, "A text without a key, about the sea and the wind."), (None, None), (1, None), (2, ""), (3, " \n\t "),
    (4, PROSE), (4, PROSE), (5, PROSE), (6, "word"), (7, "two words"), (8, "日本語 \U0001d4b3 ﬁ ½ x\x00"),
    (9, " ".join(f"{PROSE} Part {i}." for i in range(3000))), (10, "x" * 50_000), (-5, "ends with space "),
    (11, "<|endoftext|> and <|startoftext|> inside"), (12, "café München\r\n\r\n  two   spaces"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(rows(ODD), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def make_docs(spark):
    return lambda texts: spark.createDataFrame(rows(texts), SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
