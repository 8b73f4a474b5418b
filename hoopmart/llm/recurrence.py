"""Find the positions in a corpus whose fingerprint occurs more than once.

There is one fingerprint per word or per few bytes, so storing each as a row with a document key
would take many times the size of the text. Instead, they are packed into one row per (text shard,
fingerprint bucket) for the shuffle and identified by their offset in the shard. Matches are then
grouped with the shard's metadata row, which maps the offsets back to documents and spans.

A fingerprint that repeats within a shard is matched locally and shuffled only once, so a passage
shared by a third of all documents does not skew its bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hoopmart.llm import shards
from hoopmart.llm.spans import SPANS_SCHEMA
from hoopmart.session import get_shuffle_partitions

FINGERPRINTS_PER_BUCKET = 1_500_000

_MATCH_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "starts": pa.binary(),
        "widths": pa.binary(),
        "docs": pa.list_(pa.binary()),
        "bounds": pa.list_(pa.int64()),
    }
)
_SHUFFLE_SCHEMA = pa.schema(
    [
        *_MATCH_SCHEMA,
        ("bucket", pa.int32()),
        ("digests", pa.binary()),
        ("indexed", pa.binary()),
    ]
)


@dataclass(frozen=True)
class ShardFingerprints:
    """The fingerprints of a shard whose texts start at the offsets in ``bounds``.

    Entry ``i`` covers ``widths[i]`` positions from ``starts[i]``. Its fingerprint has two parts:
    the upper half of the 64-bit ``routes[i]`` selects a bucket, and ``digests[i]`` is compared
    within that bucket. Entries with the same fingerprint match if there are at least two of them
    and at least one is ``indexed``.
    """

    bounds: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    routes: np.ndarray
    digests: np.ndarray
    indexed: np.ndarray


def find_matching_spans(
    texts_df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], ShardFingerprints],
    estimated_count: int,
    digest_dtype: type[np.integer],
) -> DataFrame:
    """Return the ``spans`` of matching fingerprints, with one row per ``doc`` that has a match.

    ``fingerprint_fn`` fingerprints a batch of ``texts_df``, which has ``doc`` and ``text`` columns.
    ``estimated_count`` is the expected number of fingerprints and only sets the number of buckets.
    Digests are truncated to ``digest_dtype``: a narrow type saves space and adds some false
    positives, but never false negatives. Fingerprints that repeat within a shard count as matches
    whether or not they are indexed.
    """
    num_buckets = max(
        get_shuffle_partitions(texts_df.sparkSession),
        -(-estimated_count // FINGERPRINTS_PER_BUCKET),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_bytes = 2 * shards.SHARD_BYTES
        shard_batches = (
            batch[rows]
            for batch in batches
            for rows in shards.split_into_shards(batch["text"], shard_bytes)
        )
        for shard_id, shard in enumerate(
            shard_batches, TaskContext.get().partitionId() << 32
        ):
            yield from _pack_fingerprints(
                shard_id, shard["doc"], fingerprint_fn(shard), num_buckets, digest_dtype
            )

    # Sort so that a retried task builds the same shards regardless of input row order.
    packed_df = texts_df.sortWithinPartitions("doc").mapInArrow(
        pack_partition, from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    by_bucket = packed_df.repartitionById(num_buckets, "bucket").groupBy("bucket")
    matches_df = by_bucket.applyInArrow(
        lambda table: _match_bucket(table, digest_dtype),
        from_arrow_schema(_MATCH_SCHEMA),
    )
    spans_df = matches_df.groupBy("shard").applyInArrow(
        _resolve_spans, f"doc binary, spans {SPANS_SCHEMA}"
    )
    return spans_df.dropDuplicates(["doc"])


def _pack_fingerprints(
    shard_id: int,
    doc_keys: pa.Array,
    fingerprints: ShardFingerprints,
    num_buckets: int,
    digest_dtype: type[np.integer],
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's metadata row, then its distinct fingerprints packed in one row per bucket."""
    starts = fingerprints.starts.astype(np.uint32)
    widths = fingerprints.widths.astype(np.uint16)
    order = np.argsort(fingerprints.routes)
    group_starts = np.flatnonzero(
        shards.group_start_mask(fingerprints.routes[order], fingerprints.digests[order])
    )
    counts = np.diff(group_starts, append=len(order))

    local_matches = np.sort(order[np.repeat(counts > 1, counts)])
    yield _make_record_batch(
        _SHUFFLE_SCHEMA,
        shard=[shard_id],
        starts=[starts[local_matches].tobytes()],
        widths=[widths[local_matches].tobytes()],
        docs=[doc_keys.to_pylist()],
        bounds=[fingerprints.bounds],
        bucket=[zlib.crc32(shard_id.to_bytes(8)) % num_buckets],
    )

    distinct_indices = order[group_starts]
    bucket_ids = (fingerprints.routes[distinct_indices] >> 32) * num_buckets >> 32
    offsets = np.append(
        np.flatnonzero(shards.group_start_mask(bucket_ids)), len(distinct_indices)
    )
    yield _make_record_batch(
        _SHUFFLE_SCHEMA,
        shard=[shard_id] * (len(offsets) - 1),
        starts=shards.to_binary_array(starts[distinct_indices], offsets),
        widths=shards.to_binary_array(widths[distinct_indices], offsets),
        bucket=bucket_ids[offsets[:-1]].astype(np.int32),
        digests=shards.to_binary_array(
            fingerprints.digests[distinct_indices].astype(digest_dtype), offsets
        ),
        indexed=shards.to_binary_array(
            np.logical_or.reduceat(fingerprints.indexed[order], group_starts), offsets
        ),
    )


def _match_bucket(bucket: pa.Table, digest_dtype: type[np.integer]) -> pa.Table:
    """Filter a bucket to its matching fingerprints, passing shard metadata rows through."""
    metadata_rows = (
        bucket.filter(bucket["docs"].is_valid())
        .select(_MATCH_SCHEMA.names)
        .cast(_MATCH_SCHEMA)
    )
    packed_rows = bucket.filter(bucket["docs"].is_null())
    digests = _unpack_column(packed_rows["digests"], digest_dtype)
    sorted_digests = np.sort(digests)
    duplicate_digests = pa.array(
        sorted_digests[1:][sorted_digests[1:] == sorted_digests[:-1]]
    )
    indexed_digests = pa.array(
        digests[_unpack_column(packed_rows["indexed"], np.bool_)]
    )
    indexed_digests = indexed_digests.filter(
        pc.is_in(indexed_digests, duplicate_digests)
    )
    match_indices = np.flatnonzero(pc.is_in(pa.array(digests), indexed_digests))

    offsets = np.searchsorted(
        match_indices,
        shards.lengths_to_offsets(pc.binary_length(packed_rows["indexed"]).to_numpy()),
    )
    matches = _make_record_batch(
        _MATCH_SCHEMA,
        shard=packed_rows["shard"].combine_chunks(),
        starts=shards.to_binary_array(
            _unpack_column(packed_rows["starts"], np.uint32)[match_indices], offsets
        ),
        widths=shards.to_binary_array(
            _unpack_column(packed_rows["widths"], np.uint16)[match_indices], offsets
        ),
    )
    return pa.concat_tables(
        [metadata_rows, pa.table(matches.filter(np.diff(offsets) > 0))]
    )


def _resolve_spans(shard: pa.Table) -> pa.Table:
    """Merge a shard's matches into per-document spans."""
    metadata = shard.filter(shard["docs"].is_valid())
    doc_keys = metadata["docs"][0].values
    bounds = metadata["bounds"][0].values.to_numpy()
    starts = _unpack_column(shard["starts"], np.uint32).astype(np.int64)
    starts, stops = shards.merge_intervals(
        starts, starts + _unpack_column(shard["widths"], np.uint16)
    )
    doc_indices = shards.find_text_indices(bounds, starts)
    starts, stops = (
        (offsets - bounds[doc_indices]).astype(np.int32) for offsets in (starts, stops)
    )
    spans = shards.to_list_array(
        doc_indices, len(doc_keys), shards.to_struct_array(start=starts, stop=stops)
    )
    return pa.table({"doc": doc_keys, "spans": spans}).take(np.unique(doc_indices))


def _make_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch, filling omitted columns with nulls."""
    num_rows = len(columns["shard"])
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def _unpack_column(column: pa.ChunkedArray, dtype: type[np.generic]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
