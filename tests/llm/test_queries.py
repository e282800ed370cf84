"""End-to-end tests for the LLM queries and the corpus pipeline."""

from __future__ import annotations

import hashlib
import html
import os
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cytolake.llm import queries, statements
from cytolake.llm.vocabulary import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def load_reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )


def write_corpus(folder, docs=(), labels=(), items=()):
    """Write synthetic documents, labels and benchmark items as Parquet and return the folder path."""
    long_type, string_type = pa.int64(), pa.string()
    document_rows = [
        (doc_id, content, None, "made up", content and len(content) or 0)
        for doc_id, content in docs
    ]
    tables = {
        "documents": (
            document_rows,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "labels": (labels, {"doc_id": long_type, "quality": pa.int32()}),
        "benchmark": (items, {"item_id": long_type, "text": string_type}),
    }
    for name, (rows, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, statements.LINE_DEDUP_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.deduplicated_substrings, statements.SUBSTRING_DEDUP_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
    ],
    ids=["lines", "near duplicates", "substrings", "urls"],
)
def test_query_matches_reference_sql(spark, trial_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{trial_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, trial_dir).toArrow(), pa.table(connection.sql(statement))
        )


def test_token_digests_match_reference_tokenizer(spark, trial_dir):
    docs = pq.read_table(f"{trial_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(encoded.ids),
            sha256(",".join(map(str, encoded.ids))),
            sha256(text),
        )
        for doc_id, text, encoded in zip(
            docs["doc_id"],
            docs["text"],
            load_reference_tokenizer().encode_batch(docs["text"]),
        )
    ]
    assert collect_sorted_tuples(queries.token_round_trip(spark, trial_dir)) == sorted(
        expected
    )


def test_page_articles_extracts_article_element_text(spark, trial_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{trial_dir}/pages.parquet").to_pydict()
    expected = sorted(zip(pages["page_id"], map(extract_article, pages["html"])))
    assert (
        collect_sorted_tuples(
            queries.page_articles(spark, trial_dir), "page_id", "text"
        )
        == expected
    )


def test_secret_report(spark, tmp_path):
    # These credentials are fake.
    folder = write_corpus(
        tmp_path, [(1, "Basic bm9ib2R5Om5v token=0123456789abcdef"), (2, None)]
    )
    assert collect_sorted_tuples(queries.secret_spans(spark, folder)) == [
        (
            1,
            1,
            0,
            1,
            sha256("assign:19:41,hex:25:41"),
            "login:6:18,assign:19:41,hex:25:41",
        ),
        (2, 0, 0, 0, sha256(""), ""),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    boilerplate = generate_text("notice", 12)
    question = generate_text("question", 20)
    clean_docs = {i: generate_text(i, 120) for i in range(30)}
    low_quality_docs = {
        100 + i: generate_text(-i - 1, 120).replace(" ", "### ") for i in range(12)
    }
    boilerplate_docs = {
        200 + i: f"{generate_text(200 + i, 120)}\n{boilerplate}" for i in range(5)
    }
    other_docs = {
        300: clean_docs[0],
        301: replace_words(clean_docs[1], [60]),
        302: f"{generate_text(302, 90)} {replace_words(question, [9])}",
        303: None,
    }
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in [*clean_docs, *low_quality_docs][:-2]
    ]
    folder = write_corpus(
        tmp_path,
        (clean_docs | low_quality_docs | boilerplate_docs | other_docs).items(),
        labels,
        [(1, question)],
    )

    expected_docs = (
        clean_docs
        | {doc_id: text.split("\n")[0] for doc_id, text in boilerplate_docs.items()}
        | {204: boilerplate_docs[204]}
    )
    encoded = load_reference_tokenizer().encode_batch(list(expected_docs.values()))
    expected = [
        (doc_id, len(text), tokens.ids, True)
        for (doc_id, text), tokens in zip(expected_docs.items(), encoded)
    ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, folder), "doc_id", "n_chars", "ids", "round_trip"
        )
        == expected
    )


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, apply_stage
):
    result_df = apply_stage(
        spark, create_documents_df(spark, make_edge_case_rows()), write_corpus(tmp_path)
    )
    assert set(result_df.columns) <= {
        *corpus_pipeline.DOCUMENT_COLUMNS,
        "ids",
        "n_tokens",
        "round_trip",
    }
    assert len(result_df.collect()) == (
        5 if name == "quality_rules" else len(make_edge_case_rows())
    )


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
    )
