"""Corpus preprocessing pipeline: quality filtering, line dedup, near-duplicate removal, decontamination and BPE.

This module is part of ``cytolake.llm``. Each stage takes a Spark session, the output of the previous stage
and the data directory containing the ``labels`` and ``benchmark`` tables. All but the last return documents.

Null and empty texts fail the quality rules, but later stages retain them when run on their own. Nulls in
other columns pass through unchanged, rows with the same id and text are kept or dropped together, and
columns outside the document schema are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm.bpe import build_codec, encode_documents
from cytolake.llm.decontamination import find_contamination
from cytolake.llm.frames import configure_arrow_batch_size
from cytolake.llm.jaccard_join import drop_near_duplicates
from cytolake.llm.line_dedup import dedup_lines
from cytolake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from cytolake.llm.queries import read_table
from cytolake.llm.vocabulary import load_vocabulary
from cytolake.sources.scratch import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return _select_document_columns(apply_quality_rules(docs, rules).filter("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last one, and recompute ``n_chars``."""
    configure_arrow_batch_size(spark)
    return _select_document_columns(
        dedup_lines(docs, keep="last").withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    configure_arrow_batch_size(spark)
    return _select_document_columns(drop_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    configure_arrow_batch_size(spark)
    return _select_document_columns(
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "not contaminated"
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and flag whether they decode back to the original text."""
    configure_arrow_batch_size(spark)
    encoded_df = encode_documents(
        _select_document_columns(docs),
        build_codec(docs, load_vocabulary()),
        decode=True,
    )
    return encoded_df.withColumn(
        "round_trip", F.expr("decoded = coalesce(text, '')")
    ).drop("text", "decoded")


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in PIPELINE_STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select([column for column in DOCUMENT_COLUMNS if column in df.columns])
