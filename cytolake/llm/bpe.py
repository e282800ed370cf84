"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

A small number of distinct words make up most of a corpus. Spark counts all words, and the frequent ones are
encoded once and compiled into a minimal transducer that encoding tasks use for lookups. Words missing from it
are encoded on the fly, so token ids never depend on the lexicon and match those of the tokenizers library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm.arrays import (
    from_utf8_buffer,
    chunk_slices,
    list_lengths,
    to_list_array,
    counts_to_offsets,
    iter_text_chunks,
    to_utf8_buffer,
)
from cytolake.llm.frames import with_struct_fields
from cytolake.llm.pretokenizer import Pretokenizer
from cytolake.llm.transducer import Transducer, compile_transducer
from cytolake.llm.vocabulary import Vocabulary
from cytolake.sources.scratch import distribute_file

# Longer pieces are rare and would only deepen the automaton, so they are always encoded on the fly.
MAX_LEXICON_WORD_BYTES = 64
# Per-task limits: the LRU cache size for words outside the lexicon, and the word counts buffered before a flush.
WORD_CACHE_SIZE = 2**16
MAX_PENDING_COUNTS = 2**19
# Each distinct word is looked up once per chunk, so this module uses larger chunks than the default.
_CHUNK_BYTES = 2**22
_DECODE_BATCH_IDS = 2**20


@dataclass(frozen=True)
class Codec:
    """Column functions for one vocabulary. ``lexicon_file`` names a file distributed to all executors."""

    vocabulary: Broadcast
    lexicon_file: str

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids; null gives an empty array. Added tokens in the text map to their ids."""

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._encoder().encode, _iter_chunks(batches))

        return F.arrow_udf(encode_batches, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text; null gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Decoder(self.vocabulary.value).decode, batches)

        return F.arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self.vocabulary.value)
            for ids in map(self._encoder().encode, _iter_chunks(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

        return F.arrow_udf(round_trip_batches, "ids array<int>, decoded string")(text)

    def _encoder(self) -> Encoder:
        return Encoder(
            self.vocabulary.value, Transducer(SparkFiles.get(self.lexicon_file))
        )


def build_codec(
    docs: DataFrame, vocabulary: Vocabulary, *, lexicon_words: int = 250_000
) -> Codec:
    """Build a codec whose lexicon holds the top ``lexicon_words`` words that occur at least twice in ``text``."""
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = Pretokenizer(vocab_broadcast.value.added)
        pending = []
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words, counts = (
                pretokenizer.split(chunk["text"])[0].value_counts().flatten()
            )
            pending.append(pa.table({"word": words.cast(pa.binary()), "uses": counts}))
            if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
                yield from _merge_word_counts(pending)
                pending = []
        yield from _merge_word_counts(pending)

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            map(vocab_broadcast.value.encode_piece, words.to_pylist()),
            pa.list_(pa.int32()),
        )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word binary, uses bigint"
    )
    word_counts = (
        partial_counts.filter(F.length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    top_words = (
        word_counts.filter("uses > 1")
        .orderBy(F.desc("uses"), "word")
        .limit(lexicon_words)
    )
    entries = top_words.repartition("word").select(
        "word", F.arrow_udf(encode_words, "array<int>")("word").alias("ids")
    )
    batches = entries.toArrow().sort_by("word").to_batches(max_chunksize=2**12)
    serialized_lexicon = compile_transducer(
        pair
        for batch in batches
        for pair in zip(*batch.to_pydict().values(), strict=True)
    )
    return Codec(
        vocab_broadcast,
        distribute_file(docs.sparkSession, "lexicon", serialized_lexicon),
    )


def encode_documents(
    docs: DataFrame, codec: Codec, *, decode: bool = False
) -> DataFrame:
    """Add the token ``ids`` and ``n_tokens`` of each full text, plus the ``decoded`` text if ``decode`` is true.

    A null or empty text has no tokens and decodes to an empty string.
    """
    text = F.col("text")
    encoded = (
        with_struct_fields(docs, codec.round_trip(text))
        if decode
        else docs.withColumn("ids", codec.encode(text))
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


class Encoder:
    """Encodes texts as token ids within a task."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Transducer):
        self._splitter = Pretokenizer(vocabulary.added)
        self._lexicon = lexicon
        self._merge = vocabulary.encode_piece
        self._merge_or_recall = lru_cache(WORD_CACHE_SIZE)(vocabulary.encode_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, text_offsets = self._splitter.split(texts)
        dict_encoded = pieces.dictionary_encode()
        lookup = self._lexicon.lookup(*to_utf8_buffer(dict_encoded.dictionary))
        fallback_ids = [
            (
                self._merge_or_recall(word)
                if len(word) <= MAX_LEXICON_WORD_BYTES
                else self._merge(word)
            )
            for word in dict_encoded.dictionary.filter(~lookup.found).to_pylist()
        ]
        encodings = pa.concat_arrays(
            [
                to_list_array(lookup.counts, lookup.ids),
                pa.array(fallback_ids, pa.list_(pa.int32())),
            ]
        )
        encoding_idx = np.arange(len(lookup.found))
        encoding_idx[~lookup.found] = len(encoding_idx) + np.arange(len(fallback_ids))
        ids_per_piece = encodings.take(encoding_idx[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(text_offsets), ids_per_piece.values
        )


class Decoder:
    """Decodes token ids to texts within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(_decode(self._tokens, id_lists), pa.string())


def _iter_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield one chunk at a time, releasing unused Arrow memory in between, as token ids take more space than text."""
    for texts in batches:
        for rows in chunk_slices(texts, _CHUNK_BYTES):
            pa.default_memory_pool().release_unused()
            yield texts[rows]


def _merge_word_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    totals = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return (
        totals.rename_columns({"uses_sum": "uses"})
        .select(["word", "uses"])
        .to_batches()
    )


def _decode(tokens: pa.Array, id_lists: pa.Array) -> Iterator[str]:
    """Decode each list of ids. The last entry of ``tokens`` is an empty placeholder for out-of-vocabulary ids."""
    offsets = counts_to_offsets(list_lengths(id_lists))
    all_ids = id_lists.flatten()
    row = 0
    while row < len(id_lists):
        end = max(
            row + 1, np.searchsorted(offsets, offsets[row] + _DECODE_BATCH_IDS) - 1
        )
        ids = pc.fill_null(all_ids[offsets[row] : offsets[end]], -1).to_numpy()
        data, byte_offsets = to_utf8_buffer(
            tokens.take(
                np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
            )
        )
        texts = from_utf8_buffer(
            data, byte_offsets[offsets[row : end + 1] - offsets[row]]
        )
        yield from (text.decode(errors="replace") for text in texts.to_pylist())
        row = end
