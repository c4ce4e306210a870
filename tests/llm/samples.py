"""Synthetic text and edge-case rows for testing the corpus operators."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

WORDS = [
    "".join(letters)
    for letters in product("bdfgklmnprst", "aeiou", "bdfgklmnprst", "aeiou")
]
LONG_TEXT = " ".join(random.Random(0).choices(WORDS, k=250_000))


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def run_on_edge_cases(
    spark: SparkSession, operator, *output_columns: str
) -> dict[str, tuple]:
    """Assert that `operator` preserves all input rows and columns, and return its output values per edge case."""
    texts = {
        "null": None,
        "empty": "",
        "blank": " \n\t",
        "long": LONG_TEXT,
        "plain": generate_text("odd", 30),
    }
    cases = [*texts, "plain", "plain"]
    df = documents(spark, [texts[case] for case in cases], [0, 1, 2, 3, 4, 4, None])
    conflicting_columns = ["record", "Record_", "turn", "label", "a.b"]
    df = df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in [*conflicting_columns, *output_columns]),
        "int(NULL) AS lang",
    )

    result = operator(df)
    assert sorted(result.columns) == sorted(df.columns)
    rows = result.collect()
    assert [(row.doc_id, row.text) for row in rows] == [
        (row.doc_id, row.text) for row in df.collect()
    ]
    assert {row[name] for row in rows for name in conflicting_columns} == {"mine"}
    values = [tuple(row[name] for name in output_columns) for row in rows]
    expected_plain = tuple(
        pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
        for value in values[4]
    )
    assert values[5:] == [expected_plain, expected_plain]
    assert operator(df.where("doc_id < 0")).collect() == []
    return dict(zip(texts, values))
