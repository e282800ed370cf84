"""Find key collisions in a very large set of small records whose keys are mostly unique.

Each document produces hundreds of signatures and anchors, nearly all of them unique. Spark's per-row overhead
would be many times their size, so they are shuffled in packed form, as one binary value per bucket.

A record has a 64-bit ``key``, a 64-bit ``check`` and any additional fixed-width fields. Output records have
three flags:

- ``twinned``: the record has a duplicate, i.e. another record with the same key and the same check;
- ``spare``: the record is a redundant duplicate, and another copy is the representative;
- ``rivalled``: the record has a conflict, i.e. another record with the same key and a different check.

Flags have no false positives, but may be incomplete: a ``spare`` record may be missing ``rivalled``, and a
``rivalled`` record may be missing the other two.

Each task first resolves collisions map-side and sends one record per key to that key's bucket. The remaining
records are already resolved and are spread across all buckets, so a hot key cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cytolake.llm.arrays import (
    from_utf8_buffer,
    run_start_mask,
    combine_hashes,
    counts_to_offsets,
    iter_text_chunks,
    to_utf8_buffer,
)
from cytolake.operators.tuning import get_shuffle_partitions

_TWINNED = np.uint8(1)
_SPARE = np.uint8(2)
_RIVALLED = np.uint8(4)
_FLAGS = {"twinned": _TWINNED, "spare": _SPARE, "rivalled": _RIVALLED}
# Target size in bytes of a bucket, and of each batch of records that a task packs.
BUCKET_BYTES = 24 * 2**20


@dataclass(frozen=True)
class RecordLayout:
    """A record's additional fields as (name, numpy type) pairs, and whether to keep redundant duplicates."""

    fields: tuple[tuple[str, str], ...]
    keep_spares: bool

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(
            [("key", "<u8"), ("check", "<u8"), ("flags", "u1"), *self.fields]
        )

    def records(self, key: np.ndarray, **field_values: np.ndarray | int) -> np.ndarray:
        records = np.zeros(len(key), self.dtype)
        for name, values in {"key": key, **field_values}.items():
            records[name] = values
        return records


def find_collisions(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    layout: RecordLayout,
    estimated_count: int,
) -> DataFrame:
    """Apply ``extract_records`` to every chunk of ``texts`` and return the records with colliding keys.

    ``texts`` must be sorted within partitions: a record's bucket depends on the other records in its batch,
    and a retried task must assign it the same bucket. ``estimated_count``, the approximate number of
    records, only sets the number of buckets and does not affect the result.
    """
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * (
        1 + estimated_count * layout.dtype.itemsize // (BUCKET_BYTES * num_partitions)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(
            map(extract_records, iter_text_chunks(batches))
        ):
            yield _pack_records(records, layout, num_buckets)

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        data = bytearray().join(
            to_utf8_buffer(chunk)[0] for chunk in bucket["records"].chunks
        )
        records = np.frombuffer(data, layout.dtype)
        _flag_collisions(records)
        flags = records["flags"]
        keep_mask = (
            flags != 0
            if layout.keep_spares
            else flags & (_SPARE | _RIVALLED) == _RIVALLED
        )
        return _unpack_records(records[keep_mask])

    packed_df = texts.mapInArrow(
        pack_partition, "bucket int, records binary"
    ).repartitionById(num_partitions, "bucket")
    return packed_df.groupBy("bucket").applyInArrow(
        resolve_bucket,
        from_arrow_schema(_unpack_records(np.zeros(0, layout.dtype)).schema),
    )


def _rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= BUCKET_BYTES:
            yield np.frombuffer(buffer, chunk.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, chunk.dtype)


def _pack_records(
    records: np.ndarray, layout: RecordLayout, num_buckets: int
) -> pa.RecordBatch:
    resolved_idx = _flag_collisions(records)
    is_redundant = records["flags"] & _SPARE != 0
    shuffle_key = records["key"].copy()
    # Bucket locally resolved conflicts by (key, check) to colocate them with their duplicates from other tasks.
    # Redundant duplicates can go to any bucket, so salt them with their index.
    shuffle_key[resolved_idx] = combine_hashes(
        shuffle_key[resolved_idx], records["check"][resolved_idx]
    )
    shuffle_key[is_redundant] += np.flatnonzero(is_redundant).view(np.uint64)
    output_idx = (
        np.arange(len(records)) if layout.keep_spares else np.flatnonzero(~is_redundant)
    )
    bucket_ids = (shuffle_key[output_idx] % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    payloads = from_utf8_buffer(
        records.take(output_idx[order]).view(np.uint8),
        np.append(bucket_starts, len(order)) * records.itemsize,
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]].astype(np.int32),
            "records": payloads.cast(pa.binary()),
        }
    )


def _flag_collisions(records: np.ndarray) -> np.ndarray:
    """Flag the collisions among ``records`` in place, and return the indices of all but one record per key."""
    indices = _find_duplicate_candidates(np.ascontiguousarray(records["key"]))
    key, check, flags = (records[field][indices] for field in ("key", "check", "flags"))
    order = np.lexsort((flags & _SPARE, check, key))
    indices, flags = indices[order], flags[order]
    is_new_key = run_start_mask(key[order])
    is_new_check = is_new_key | run_start_mask(check[order])
    key_group_ids = np.cumsum(is_new_key)
    check_group_ids = np.cumsum(is_new_check)
    flags[~is_new_check] |= _SPARE
    flags[np.bincount(check_group_ids)[check_group_ids] > 1] |= _TWINNED
    has_conflict = (is_new_check & ~is_new_key) | (flags & _RIVALLED != 0)
    flags[np.bincount(key_group_ids, has_conflict)[key_group_ids] > 0] |= _RIVALLED
    records["flags"][indices] = flags
    return indices[~is_new_key]


def _find_duplicate_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate keys, plus a few false positives.

    This is a cheap prefilter: sorting the keys alone is much faster than sorting whole records.
    """
    sorted_keys = np.sort(keys)
    slot_mask = 2 ** (len(keys).bit_length() + 1) - 1
    slot_has_duplicate = np.zeros(slot_mask + 1, bool)
    slot_has_duplicate[
        sorted_keys[~run_start_mask(sorted_keys)].view(np.int64) & slot_mask
    ] = True
    return np.flatnonzero(slot_has_duplicate[keys.view(np.int64) & slot_mask])


def _unpack_records(records: np.ndarray) -> pa.Table:
    def to_arrow_array(values: np.ndarray) -> pa.Array:
        if values.dtype.kind != "V":
            return pa.array(values.astype(np.int64))
        return from_utf8_buffer(
            values.tobytes(), counts_to_offsets(np.full(len(values), values.itemsize))
        ).cast(pa.binary())

    columns = {
        name: to_arrow_array(records[name])
        for name in records.dtype.names
        if name != "flags"
    }
    return pa.table(
        columns | {name: records["flags"] & flag != 0 for name, flag in _FLAGS.items()}
    )
