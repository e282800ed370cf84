"""Match many glob patterns at once with a bit-parallel automaton.

Each pattern is a chain of states, one bit per state, and all chains are packed into a vector of 64-bit words.
Each input byte advances all of them with a shift and two masks (Baeza-Yates and Gonnet's Shift-And, with
the self-loops of Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002). There is no
backtracking, so matching is linear in the text length for any set of patterns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cytolake.llm.arrays import to_utf8_buffer

_BYTES = np.arange(256)
_CONTINUATION = _BYTES & 0xC0 == 0x80
_WITHIN_SEGMENT = _BYTES != ord("/")
_GLOB_TOKEN = re.compile(rb"\*\*|\\.|.", re.DOTALL)
# Limit on the number of 64-bit words of automaton state per batch of texts.
STATE_WORDS = 2**16


class GlobAutomaton:
    """A matcher for a set of glob patterns, each of which must match the entire text.

    ``**`` matches anything, ``*`` anything without a slash, and ``?`` a single character other than
    a slash. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        # Per state, the bytes that transition into it from the previous state, and the bytes it self-loops on.
        enter_masks: list[np.ndarray] = []
        loop_masks: list[np.ndarray] = []
        start_states, final_states = [], []
        empty_mask = np.zeros(256, bool)
        for pattern in patterns:
            start_states.append(len(enter_masks))
            enter_masks.append(empty_mask)
            loop_masks.append(empty_mask)
            for token in _GLOB_TOKEN.findall(pattern.encode()):
                if token in (b"*", b"**"):
                    loop_masks[-1] = loop_masks[-1] | _WITHIN_SEGMENT | (token == b"**")
                else:
                    enter_masks.append(
                        _WITHIN_SEGMENT & ~_CONTINUATION
                        if token == b"?"
                        else _BYTES == token[-1]
                    )
                    loop_masks.append(_CONTINUATION if token == b"?" else empty_mask)
            final_states.append(len(enter_masks) - 1)

        states = np.arange(len(enter_masks))
        self._enter, self._loop = (
            _pack_bits(np.reshape(masks, (-1, 256)).T)
            for masks in (enter_masks, loop_masks)
        )
        self._start, self._accept = _pack_bits(
            np.stack([np.isin(states, start_states), np.isin(states, final_states)])
        )
        self._final_states = np.array(final_states, np.int64)

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each text, or null if none matches."""
        data, offsets = to_utf8_buffer(texts)
        input_bytes = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        pattern_idx = np.empty(len(texts), np.int32)
        for batch in np.array_split(
            longest_first, 1 + len(texts) * len(self._start) // STATE_WORDS
        ):
            pattern_idx[batch] = self._winners(
                self._run(input_bytes, offsets[batch], lengths[batch])
            )
        return pa.array(pattern_idx, mask=pattern_idx < 0)

    def _run(
        self, input_bytes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the active states after each text. Texts must be sorted longest first, so unfinished ones form a prefix."""
        states = np.tile(self._start, (len(starts), 1))
        unfinished_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        )
        for position, count in enumerate(unfinished_counts.tolist()):
            active = states[:count]
            byte = input_bytes[starts[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:count] = shifted & self._enter[byte] | active & self._loop[byte]
        return states

    def _winners(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_idx = np.argmax(accepted != 0, axis=1)
        bits = accepted[np.arange(len(accepted)), word_idx]
        lowest_bit = np.frexp((bits & -bits).astype(np.float64))[1] - 1
        return np.where(
            bits != 0,
            np.searchsorted(self._final_states, 64 * word_idx + lowest_bit),
            -1,
        )


def _pack_bits(rows: np.ndarray) -> np.ndarray:
    """Pack rows of booleans into rows of 64-bit words, least significant bit first."""
    padded = np.zeros((len(rows), 64 * (rows.shape[1] // 64 + 1)), bool)
    padded[:, : rows.shape[1]] = rows
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")
