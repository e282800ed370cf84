"""Load a byte-level BPE vocabulary and encode pre-tokenized pieces of text."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes that the tokenizer file represents as themselves. The rest map, in order, to code points from 256 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_ID_BITS = 24


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` indexed by id, the ids of single bytes and ``added`` tokens, and the ``merges``.

    To save memory and time, ``merges`` uses packed integers, mapping (left id, right id) to (rank, merged id).
    """

    tokens: Sequence[bytes]
    byte_ids: Sequence[int]
    added: Mapping[bytes, int]
    merges: Mapping[int, int]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a piece by repeatedly applying the lowest-rank merge, leftmost first. A heap keeps this near linear."""
        if piece in self.added:
            return [self.added[piece]]
        get_merge = self.merges.get
        # -1 marks removed symbols and the end sentinel. Index -1 wraps around to it, so it guards the start too.
        ids = [*map(self.byte_ids.__getitem__, piece), -1]
        prev_idx = list(range(-1, len(piece)))
        next_idx = list(range(1, len(piece) + 2))
        heap = [
            (merge, i)
            for i in range(len(piece))
            if (merge := get_merge(ids[i] << _ID_BITS | ids[i + 1]))
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_idx[left]
            if get_merge(ids[left] << _ID_BITS | ids[right]) != merge:
                continue
            ids[left], ids[right] = merge & (1 << _ID_BITS) - 1, -1
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            if merge := get_merge(ids[prev_idx[left]] << _ID_BITS | ids[left]):
                heapq.heappush(heap, (merge, prev_idx[left]))
            if merge := get_merge(ids[left] << _ID_BITS | ids[next_idx[left]]):
                heapq.heappush(heap, (merge, left))
        return [token_id for token_id in ids if token_id >= 0]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a Hugging Face ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE")

    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 256)
    }
    vocab = config["model"]["vocab"]
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    tokens = {token_id: token for token, token_id in added.items()}
    tokens |= {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token_id not in tokens
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return Vocabulary(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        added,
        {
            vocab[a] << _ID_BITS | vocab[b]: rank << _ID_BITS | vocab[a + b]
            for rank, (a, b) in enumerate(merge_pairs, 1)
        },
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
