"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "row",
    "_row",
    "_Finding",
    "_fields",
    "key",
    "line",
    "seed",
    "first",
    "count",
    "n_words",
    "KEPT",
    "a.b",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def generate_text(seed, length, vocabulary=5000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def replace_words(text, positions, prefix="x"):
    """Replace the word at each of ``positions`` with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(words(text))
    )


def create_df(spark, rows, **column_types):
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, list(column_types))).repartition(3)


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose column name collisions."""
    docs_df = create_df(spark, list(rows), doc_id=pa.int64(), text=pa.string())
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows():
    """Return rows with null, empty and very long texts, null and duplicate ids, and an exact duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r"),
        (9004, generate_text("long", 120_000)),
        (9005, "é" * 300_000),
        (9006, generate_text("twice", 80)),
        (9006, generate_text("twice", 80)),
        (9006, generate_text("same id", 80)),
        (None, generate_text("no id", 80)),
        (None, None),
        (-(2**63), "one\u00a0word\u2003only \0"),
    ]


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
