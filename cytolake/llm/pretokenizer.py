"""Vectorized pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary.

A pre-token is an English contraction, a run of letters, digits or other symbols with an optional leading
space, or a run of whitespace. An added token, such as an end-of-text marker, is always its own pre-token.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from cytolake.llm.arrays import from_utf8_buffer, run_start_mask, to_utf8_buffer

_LETTER, _DIGIT, _SIGN, _SPACE, _UNKNOWN = range(5)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class Pretokenizer:
    """Byte-level BPE pre-tokenizer that keeps ``added_tokens`` intact."""

    def __init__(self, added_tokens: Iterable[bytes]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens as bytes, and each text's offset into it. A null text has no pre-tokens."""
        data, text_offsets = to_utf8_buffer(texts)
        added_spans = self._added_spans(data, text_offsets)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[text_offsets] = is_boundary[added_spans] = True
        is_start = self._openings(data, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        pretoken_offsets = np.flatnonzero(is_start)
        return from_utf8_buffer(data, pretoken_offsets), np.searchsorted(
            pretoken_offsets, text_offsets
        )

    def _added_spans(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            pairwise(text_offsets.tolist())
            if self._added and self._added.search(data)
            else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._added.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _openings(self, data: bytes, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts and the end of the data. Pre-tokens and lookaheads never cross a boundary."""
        byte_values = np.frombuffer(data + bytes(3), np.uint8)
        char_classes = self._kinds_of_bytes(data)
        is_start = is_boundary.copy()
        is_start[: len(data)] |= run_start_mask(char_classes)

        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1 : len(data)]
        )
        is_start[last_space + 1] = byte_values[last_space] != ord(" ")
        while (is_continuation_byte := byte_values[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_start[last_space] = True

        apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
        for contraction in _CONTRACTIONS:
            suffix_indices = apostrophes[:, None] + np.arange(1, len(contraction))
            is_match = np.all(
                (byte_values[suffix_indices] == list(contraction[1:]))
                & ~is_boundary[suffix_indices],
                axis=1,
            )
            (
                is_start[apostrophes[is_match] + 1],
                is_start[apostrophes[is_match] + len(contraction)],
            ) = (False, True)
        return is_start

    def _kinds_of_bytes(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds_of(np.arange(256)).tobytes()),
            np.uint8,
        )
        non_ascii = np.flatnonzero(byte_values >= 0x80)
        code_points = np.frombuffer(
            byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(byte_values[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with ``tokenizers`` and cache the results, since Unicode versions differ on what is a letter."""
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            splitter = ByteLevel(add_prefix_space=False)
            class_matches = [
                len(splitter.pre_tokenize_str(sample_char + chr(code_point))) == 1
                for sample_char in "a1!"
            ]
            self._kinds[code_point] = (
                class_matches.index(True) if any(class_matches) else _SPACE
            )
        return self._kinds[code_points]
