"""Document text statistics as native Spark SQL expressions, with no shuffle or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytolake.llm.frames import let, split_on_whitespace

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
_POSITION_BITS = 31


class _FeatureInputs(NamedTuple):
    text: Column
    words: Column
    counts: Column


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _char_class_ratio(character_class: str) -> Callable[[_FeatureInputs], Column]:
    return lambda doc: _ratio(
        F.regexp_count(doc.text, F.lit(character_class)), doc.counts["word_chars"]
    )


# Features available to quality rules. Values are never null or negative.
FEATURES: dict[str, Callable[[_FeatureInputs], Column]] = {
    "words": lambda doc: doc.counts["n_words"].cast("double"),
    "mean_word_length": lambda doc: _ratio(
        doc.counts["word_chars"], doc.counts["n_words"]
    ),
    "symbols_per_word": lambda doc: _ratio(
        doc.counts["n_symbols"], doc.counts["n_words"]
    ),
    "repeated_word_share": lambda doc: _ratio(
        doc.counts["n_repeat_words"], doc.counts["n_words"]
    ),
    "duplicate_line_share": lambda doc: _ratio(
        doc.counts["n_dup_lines"], _count_occurrences(doc.text, "\n") + 1
    ),
    "words_per_line": lambda doc: _ratio(
        doc.counts["n_words"], _count_occurrences(doc.text, "\n") + 1
    ),
    "stops_per_word": lambda doc: _ratio(
        _count_occurrences(doc.text, "."), doc.counts["n_words"]
    ),
    "exclamations_per_word": lambda doc: _ratio(
        _count_occurrences(doc.text, "!?"), doc.counts["n_words"]
    ),
    "distinct_word_share": lambda doc: _ratio(
        F.size(F.array_distinct(doc.words)), doc.counts["n_words"]
    ),
    "capital_share": _char_class_ratio(r"\p{Lu}"),
    "digit_share": _char_class_ratio(r"\p{Nd}"),
    "punctuation_share": _char_class_ratio(r"[\p{P}\p{S}]"),
}


def text_statistics(text: Column, features: Iterable[str] = ()) -> Column:
    """Return a struct of the ``COUNT_FIELDS`` and the requested ``FEATURES``. Null text is treated as empty.

    - ``n_words`` and ``word_chars``: the number and total length of words, split on ASCII whitespace;
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text.
    """
    text = F.coalesce(text, F.lit(""))

    def build_result(doc: _FeatureInputs) -> Column:
        counts = (doc.counts[name].alias(name) for name in COUNT_FIELDS)
        return F.struct(
            *counts, *(FEATURES[name](doc).alias(name) for name in features)
        )

    def compute_statistics(words: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        n_symbols = _count_occurrences(text, SYMBOLS)
        values = (
            F.size(words),
            word_chars,
            n_symbols,
            _count_duplicate_lines(text),
            _count_repeated_words(words),
        )
        counts = F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(COUNT_FIELDS, values, strict=True)
            )
        )
        return let(
            counts,
            lambda bound_counts: build_result(
                _FeatureInputs(text, words, bound_counts)
            ),
        )

    return let(split_on_whitespace(text), compute_statistics)


def _count_occurrences(text: Column, ascii_characters: str) -> Column:
    stripped = text
    for character in ascii_characters:
        stripped = F.replace(stripped, F.lit(character))
    return F.octet_length(text) - F.octet_length(stripped)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are sorted as packed integers, with the hash in the high bits and the position in the low
    bits. Only those with equal hashes are compared as strings.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(REPEAT_WINDOW)]

    def pack_ngram(_: Column, position: Column) -> Column:
        return (
            F.shiftleft(F.hash(*ngram_at(position)).cast("bigint"), _POSITION_BITS)
            + position
        )

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(position)).alias("words"),
            position.alias("place"),
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _filter_duplicate_entries(
        F.transform(start_words, pack_ngram),
        lambda packed: F.shiftright(packed, _POSITION_BITS),
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda entry: entry["words"]
    )
    positions = F.transform(
        duplicates,
        lambda entry: F.array(
            *(entry["place"] + offset for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose ``key`` occurs more than once. Sorting the entries must order them by ``key``."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbor(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, matches_neighbor)

    return let(F.sort_array(entries), filter_adjacent_duplicates)
