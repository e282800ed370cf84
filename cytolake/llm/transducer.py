"""A minimal acyclic finite-state transducer (FST) from byte strings to id lists, in a memory-mappable file.

It is built from sorted words in one pass (Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers", 2001). Ids are emitted as early as the input allows and equivalent states
are merged, so words share their prefixes, their suffixes and the output ids of both.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from cytolake.llm.arrays import counts_to_offsets, concat_ranges

# An arc's label is either a byte or this end-of-word marker, which sorts first.
_END_LABEL = -1
_NUM_LABELS = 257
_Arc = tuple[int, tuple[int, ...], int]


class LookupResult(NamedTuple):
    """A ``found`` flag and id count per word, plus the ``ids`` of all found words, concatenated in order."""

    found: np.ndarray
    counts: np.ndarray
    ids: np.ndarray


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, ids) pairs into a serialized transducer. Words must be distinct and in ascending order."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}
    # Pending arcs of each state on the previous word's path. Their outputs still start at the word's first id.
    path: list[list[_Arc]] = [[]]
    previous_word = None

    def minimize_path(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            output_prefix = (
                arcs[0][1]
                if len(arcs) == 1
                else commonprefix([ids for _, ids, _ in arcs])
            )
            signature = tuple(
                (label, ids[len(output_prefix) :], target)
                for label, ids, target in arcs
            )
            path[-1].append(
                (
                    previous_word[len(path) - 1],
                    output_prefix,
                    states.setdefault(signature, len(states)),
                )
            )

    for word, ids in entries:
        if previous_word is not None and word <= previous_word:
            raise ValueError("words must be distinct and ascending")
        minimize_path(len(commonprefix([previous_word or b"", word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((_END_LABEL, tuple(ids), 0))
        previous_word = word
    minimize_path(0)
    return _serialize(states, root=states.setdefault(tuple(path[0]), len(states)))


def _serialize(states: dict[tuple[_Arc, ...], int], root: int) -> bytes:
    """Serialize the root state and arc count, then the arcs' sorted keys, targets, output offsets and outputs."""
    keys = np.fromiter(
        (
            state * _NUM_LABELS + arc[0]
            for arcs, state in states.items()
            for arc in arcs
        ),
        "<i8",
    )
    targets = np.fromiter((arc[2] for arcs in states for arc in arcs), "<i4")
    offsets = counts_to_offsets(
        np.fromiter((len(arc[1]) for arcs in states for arc in arcs), np.int64)
    ).astype("<i4")
    outputs = np.fromiter(
        (output_id for arcs in states for arc in arcs for output_id in arc[1]), "<i4"
    )
    return b"".join(
        section.tobytes()
        for section in (
            np.array([root, len(keys)], "<i8"),
            keys,
            targets,
            offsets,
            outputs,
        )
    )


class Transducer:
    """A compiled transducer, memory-mapped read-only so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        self._root, self.arc_count = buffer[:16].view("<i8").tolist()
        self._keys = buffer[16 : 16 + 8 * self.arc_count].view("<i8")
        arc_data = buffer[16 + 8 * self.arc_count :].view("<i4")
        self._targets, self._offsets, self._outputs = np.split(
            arc_data, [self.arc_count, 2 * self.arc_count + 1]
        )

    def lookup(self, data: bytes, offsets: np.ndarray) -> LookupResult:
        """Look up the words delimited by ``offsets`` in ``data``, advancing all of them one byte per vectorized step."""
        input_bytes = np.frombuffer(data + b"\0", np.uint8)
        found = np.zeros(len(offsets) - 1, bool)
        word_idx = np.arange(len(found) if self.arc_count else 0)
        state = np.full(len(word_idx), self._root)
        depth = 0
        emitting_words = [word_idx[:0]]
        emitting_arcs = [word_idx[:0]]
        while len(word_idx):
            position = offsets[word_idx] + depth
            at_end = position == offsets[word_idx + 1]
            key = state * _NUM_LABELS + np.where(
                at_end, _END_LABEL, input_bytes[position].astype(np.int64)
            )
            arc_idx = np.minimum(np.searchsorted(self._keys, key), self.arc_count - 1)
            has_arc = self._keys[arc_idx] == key
            has_output = has_arc & (self._offsets[arc_idx] < self._offsets[arc_idx + 1])
            emitting_words.append(word_idx[has_output])
            emitting_arcs.append(arc_idx[has_output])
            found[word_idx[has_arc & at_end]] = True
            is_active = has_arc & ~at_end
            word_idx = word_idx[is_active]
            state = self._targets[arc_idx[is_active]].astype(np.int64)
            depth = depth + 1

        word_idx = np.concatenate(emitting_words)
        arc_idx = np.concatenate(emitting_arcs)
        order = np.argsort(word_idx, kind="stable")
        order = order[found[word_idx[order]]]
        starts = self._offsets[arc_idx[order]]
        sizes = self._offsets[arc_idx[order] + 1] - starts
        counts = np.bincount(word_idx[order], sizes, len(found)).astype(np.int64)
        return LookupResult(found, counts, self._outputs[concat_ranges(starts, sizes)])
