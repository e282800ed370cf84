from __future__ import annotations

import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cytolake.llm.arrays import to_list_array, to_utf8_buffer
from cytolake.llm.bpe import Encoder, build_codec, encode_documents
from cytolake.llm.transducer import Transducer, compile_transducer
from cytolake.llm.vocabulary import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR, load_vocabulary
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = [*" \n\t'sdtm1!é\u00a0\u3000\x1c\x85\0½😀", "  ", "re", "ve", "ll", " the"]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


def build_transducer(directory, entries):
    (directory / "lexicon").write_bytes(compile_transducer(sorted(entries.items())))
    return Transducer(str(directory / "lexicon"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )


@pytest.fixture(scope="module")
def encoder(tmp_path_factory):
    vocabulary = load_vocabulary()
    entries = {
        word: vocabulary.encode_piece(word) for word in vocabulary.tokens[:2000:2]
    }
    return Encoder(
        vocabulary, build_transducer(tmp_path_factory.mktemp("bpe"), entries)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_tokenizers_library(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_token_ids_match_across_unicode_range(encoder, library):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\0", max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), max_size=4),
    )
)
def test_transducer_lookup_matches_source_mapping(tmp_path_factory, entries):
    lookup_keys = [
        b"",
        b"c",
        *entries,
        *(word[:-1] for word in entries),
        *(word + b"a" for word in entries),
    ]
    result = build_transducer(tmp_path_factory.mktemp("words"), entries).lookup(
        *to_utf8_buffer(pa.array(lookup_keys))
    )
    assert result.found.tolist() == [word in entries for word in lookup_keys]
    assert to_list_array(result.counts, result.ids).to_pylist() == [
        entries.get(word, []) for word in lookup_keys
    ]


def test_transducer_shares_suffixes_and_rejects_unsorted_input(tmp_path):
    suffix_ids = {b"ing": [100], b"ed": [101, 102]}
    entries = {
        bytes([stem]) + suffix: [stem, *ids]
        for stem in range(50)
        for suffix, ids in suffix_ids.items()
    }
    assert (
        build_transducer(tmp_path, entries).arc_count == 50 + len("ing") + len("ed") + 1
    )
    with pytest.raises(ValueError, match="ascending"):
        compile_transducer([(b"b", [1]), (b"a", [2])])


def test_documents_round_trip_through_encode_and_decode(strained, library):
    rows = [
        *enumerate(generate_text(seed, 50, 300) for seed in range(30)),
        (50, "it's<|endoftext|> 😀\n\n"),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(strained, rows).withColumn("ids", F.lit("extra"))
    codec = build_codec(docs_df, load_vocabulary(), lexicon_words=200)
    decoded_df = encode_documents(docs_df, codec).withColumn(
        "decoded", codec.decode(F.col("ids"))
    )
    expected = [
        (doc_id, text or "", ids := library.encode(text or "").ids, len(ids))
        for doc_id, text in rows
    ]
    for result_df in (decoded_df, encode_documents(docs_df, codec, decode=True)):
        assert collect_sorted_tuples(
            result_df, "doc_id", "decoded", "ids", "n_tokens"
        ) == sort_rows(expected)


def test_handles_empty_input_and_invalid_token_ids(spark, library):
    codec = build_codec(create_documents_df(spark, []), load_vocabulary())
    assert (
        collect_sorted_tuples(encode_documents(create_documents_df(spark, []), codec))
        == []
    )
    invalid_ids = [*library.encode("😀").ids[:1], 64, 99_999, 50_256]
    ids_df = spark.createDataFrame(
        pa.table(
            {"ids": pa.array([invalid_ids, None, [None, -1, 65]], pa.list_(pa.int32()))}
        )
    )
    decoded = [text for (text,) in ids_df.select(codec.decode(F.col("ids"))).collect()]
    assert decoded == [library.decode(invalid_ids, False), "", "b"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )
