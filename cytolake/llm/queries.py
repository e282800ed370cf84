"""Queries that run each operator with its production settings on a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as Parquet. When an
operator rewrites text, its query returns SHA-256 digests of the output so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm.bpe import build_codec, encode_documents
from cytolake.llm.chat import build_perspective_examples
from cytolake.llm.decontamination import find_contamination
from cytolake.llm.frames import configure_arrow_batch_size, split_on_whitespace
from cytolake.llm.html_extraction import extract_main_text
from cytolake.llm.jaccard_join import find_near_duplicate_groups
from cytolake.llm.line_dedup import dedup_lines
from cytolake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from cytolake.llm.secret_scan import PATTERN_KINDS, scan_secrets
from cytolake.llm.substring_dedup import dedup_substrings
from cytolake.llm.url_filters import (
    file_type_rules,
    filter_urls,
    host_word_rules,
    site_rules,
)
from cytolake.llm.vocabulary import load_vocabulary

# Crawl policy. Site rules take precedence; if none matches, these host words and file types are blocked.
SITE_VERDICTS = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
BLOCKED_FILE_TYPES = (
    "css",
    "exe",
    "gif",
    "jpeg",
    "jpg",
    "js",
    "mp3",
    "mp4",
    "png",
    "zip",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the one with the highest id."""
    deduplicated_df = dedup_lines(_read_document_texts(spark, data_dir), keep="last")
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the lowest id in its connected component at Jaccard threshold 0.8."""
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated passage of 35 or more words, and return word counts and a digest per document."""
    kept_sha256 = _sha256(F.array_join(split_on_whitespace(F.col("text")), " ")).alias(
        "kept_sha256"
    )
    return dedup_substrings(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML once per participant, with a loss mask over that participant's messages."""
    return build_perspective_examples(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes both the fixed and the learned quality rules."""
    docs = _read_document_texts(spark, data_dir)
    return apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    docs = _read_document_texts(spark, data_dir)
    return encode_documents(
        docs, build_codec(docs, load_vocabulary()), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page.

    ``rule`` is the site rule that matches the raw URL, and takes precedence. Other URLs are canonicalized and
    checked against the site rules, blocked host words and blocked file types. ``reason`` is the deciding rule.
    """
    site_policy = site_rules(SITE_VERDICTS)
    blocklist = host_word_rules("block", BLOCKED_HOST_WORDS) + file_type_rules(
        "block", BLOCKED_FILE_TYPES
    )
    site_matches_df = filter_urls(
        read_table(spark, data_dir, "pages"), site_policy, as_written=True
    )
    verdicts_df = filter_urls(
        site_matches_df.selectExpr(
            "page_id", "url", "rule as site", "verdict as by_site"
        ),
        site_policy + blocklist,
    )
    return verdicts_df.selectExpr(
        "page_id",
        "host",
        "path",
        "site as rule",
        "if(site is null, verdict, by_site) as verdict",
        "coalesce(site, rule) as reason",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-token window with a benchmark item, allowing up to two mismatched tokens."""
    return find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the regex-only kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return scan_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _sha256(format_spans(filter_by_kind(*PATTERN_KINDS))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
