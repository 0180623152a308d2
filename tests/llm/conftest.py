"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Nulls, blanks, a very long text, repeated rows and clashing column names."""
    shared = " ".join(f"shared{i}" for i in range(60)) + "."
    texts = [
        None, "", " \t\r\n", "one", "one", "Two\x0bWORDS", "no\x85break here\xa0now", shared, "intro " + shared, LONG, LONG,
        "a " * 200, "line one here.\nline one here.\n\n  \nlast", "é ü ß " * 20, "<|endoftext|> #tag $5 & more",
    ]
    rows = [(i, t, "mine", i, f"x{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, _row string, starts long, copies string").repartition(3)


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")
