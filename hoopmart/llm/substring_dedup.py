"""Substring deduplication using fixed-block anchors. Removes every copy of a repeated passage.

Each text is split into non-overlapping blocks of half a window (Bentley and McIlroy, 1999). Every
window contains a whole block, so both copies of a repeated window are found by probing the block
index with every block-length sliding window.

Each hit is then extended left and right into all the candidate windows that contain it. A candidate
is confirmed if another hit produces the same window, and overlapping windows are merged into
maximal repeats. Candidates are matched by grouping rather than by pairing hits, so the cost is
linear, not quadratic, in the number of copies of a passage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, size, when

from hoopmart.llm import shards
from hoopmart.llm.corpus import select_keyed_texts
from hoopmart.llm.recurrence import ShardFingerprints, find_matching_spans
from hoopmart.llm.scratch import scratch_tables, materialize
from hoopmart.llm.spans import split_outside_spans, with_covered_spans

MIN_WORDS = 35
# Estimate used only to choose the number of tasks.
_BYTES_PER_WORD = 6


def remove_repeats(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add the ``repeats`` column from :func:`find_repeats` and remove those words from ``text``.

    Whitespace around a repeat is preserved. Texts without repeats, including nulls, are unchanged.
    """
    deduped_text = shards.map_text_shards(_cut, "string", col("repeats"))
    repeats_df = find_repeats(docs_df, min_words)
    return repeats_df.withColumn(
        "text", when(size("repeats") == 0, col("text")).otherwise(deduped_text)
    )


def find_repeats(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``repeats``: the maximal word spans covered by windows that occur more than once.

    A window is ``min_words`` consecutive words of one text, compared verbatim but ignoring the
    whitespace between them. The other occurrence may be in the same text or in a duplicate row.
    Null, empty and short texts have no repeats. Candidate windows are compared by two independent
    hashes, with a false positive rate of about one in 10^13.
    """
    if min_words < 3:
        raise ValueError("min_words must be at least 3")
    block = (min_words + 1) // 2
    texts_df = select_keyed_texts(docs_df)
    with scratch_tables(docs_df.sparkSession) as save:
        total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
        fingerprint_blocks = partial(_fingerprint_blocks, block=block)
        hits_df = save(
            find_matching_spans(
                texts_df, fingerprint_blocks, total_bytes // _BYTES_PER_WORD, np.uint32
            )
        )

        candidates_per_span = col("stop") - col("start") + min_words - block
        num_candidates = (
            hits_df.select(inline("spans")).agg(F.sum(candidates_per_span)).first()[0]
            or 0
        )
        fingerprint_windows = partial(
            _fingerprint_candidate_windows, block=block, window=min_words
        )
        hit_texts_df = texts_df.join(hits_df.hint("merge"), "doc")
        windows_df = materialize(
            find_matching_spans(
                hit_texts_df, fingerprint_windows, num_candidates, np.uint64
            )
        )
    return with_covered_spans(docs_df, windows_df, min_words, "repeats")


def _fingerprint_blocks(batch: pa.RecordBatch, block: int) -> ShardFingerprints:
    """Fingerprint every ``block`` consecutive words, indexing those at a multiple of ``block``."""
    words = shards.TokenizedShard.spaced(batch["text"].to_pylist())
    counts = np.maximum(np.diff(words.bounds) - block + 1, 0)
    starts = shards.concat_ranges(words.bounds[:-1], counts)
    hashes = shards.rolling_hashes(words.hashes(seed=0), block)[starts]
    is_aligned = shards.concat_ranges(0, counts) % block == 0
    return ShardFingerprints(
        words.bounds, starts, np.ones_like(starts), hashes, hashes, is_aligned
    )


def _fingerprint_candidate_windows(
    batch: pa.RecordBatch, block: int, window: int
) -> ShardFingerprints:
    """Fingerprint every window that contains a block hit. ``spans`` holds the hits' start positions."""
    words = shards.TokenizedShard.spaced(batch["text"].to_pylist())
    text_indices, hit_starts, hit_stops = _to_shard_offsets(batch["spans"], words)
    range_starts = np.maximum(hit_starts - (window - block), words.bounds[text_indices])
    range_stops = np.minimum(hit_stops, words.bounds[text_indices + 1] - window + 1)
    range_starts, range_stops = shards.merge_intervals(
        range_starts[range_starts < range_stops],
        range_stops[range_starts < range_stops],
    )
    starts = shards.concat_ranges(range_starts, range_stops - range_starts)
    bucket_hashes, digests = (
        shards.rolling_hashes(words.hashes(seed), window)[starts] for seed in (1, 2)
    )
    all_indexed = np.ones(len(starts), bool)
    return ShardFingerprints(
        words.bounds, starts, np.ones_like(starts), bucket_hashes, digests, all_indexed
    )


def _cut(texts: list[bytes], repeats: pa.ListArray) -> pa.Array:
    words = shards.TokenizedShard.spaced(texts)
    text_indices, starts, stops = _to_shard_offsets(repeats, words)
    text_offsets = words.shard.bounds[text_indices]
    byte_spans = np.column_stack(
        [words.starts[starts] - text_offsets, words.stops[stops - 1] - text_offsets]
    )
    spans_by_text = np.split(
        byte_spans, np.searchsorted(text_indices, np.arange(1, len(texts)))
    )
    deduped_texts = [
        b"".join(split_outside_spans(text, spans.tolist()))
        for text, spans in zip(texts, spans_by_text)
    ]
    return pa.array(deduped_texts, pa.binary()).view(pa.string())


def _to_shard_offsets(
    spans: pa.ListArray, words: shards.TokenizedShard
) -> tuple[np.ndarray, ...]:
    """Return each span's text index, and its start and stop as word offsets in the whole shard."""
    text_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    shard_offsets = (
        words.bounds[text_indices] + offsets.to_numpy()
        for offsets in spans.flatten().flatten()
    )
    return text_indices, *shard_offsets
