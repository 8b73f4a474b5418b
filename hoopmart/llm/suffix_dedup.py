"""Suffix-array deduplication: exact, byte-level removal of text that repeats earlier text.

A *window* is the first ``min_bytes`` bytes of a suffix. Suffixes are ranked by prefix doubling
(Manber and Myers, 1993), with unique ones discarded after every sort (Dementiev et al., 2008).
Those still tied at the window length are duplicates, except for the earliest in each tied group.

Sorting one row per byte of a corpus is too expensive, so the initial rank of a suffix is its
window's *anchor* (minimizer): the substring of about two thirds of it with the smallest hash.
Equal windows have equal anchors, and adjacent windows usually share one, so this rank is stored
per *piece*, a run of windows with one anchor. Three optimizations follow; none changes the result:

- Suffixes with a unique anchor are filtered out before any text is shuffled.
- Identical pieces would tie in every round, so only the earliest is ranked. This prevents a huge
  group of duplicates from landing in a single task.
- Ties never span anchors, so one shuffle by anchor serves all the sorts. The pieces of a hot
  anchor, such as at the boundary of a very common passage, are first re-split by longer anchors.

Hashes only determine which suffixes are compared. Equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    inline_outer,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hoopmart.llm import shards
from hoopmart.llm.corpus import select_keyed_texts, unique_column_name
from hoopmart.llm.recurrence import ShardFingerprints, find_matching_spans
from hoopmart.llm.scratch import Save, scratch_tables, materialize
from hoopmart.llm.spans import split_outside_spans, with_covered_spans
from hoopmart.operators.joins import hot_keys
from hoopmart.operators.keys import aggregate, union_all
from hoopmart.session import get_shuffle_partitions

MIN_BYTES = 100
# Maximum prefix length, in bytes, that the first sort compares directly.
SEED_BYTES = 32
HOT_ANCHOR_PIECES = 256
TEXT_BYTES_PER_TASK = 1 << 20
# In periodic text the anchor moves with every window, so this many are grouped into one piece.
_PERIODIC_WINDOWS = 128
_CACHED_WINDOWS = 1 << 15
_MASK_BITS = 40
_SLOTS_PER_TASK = 64


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping the same columns.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. Texts without
    repeats, including nulls, are unchanged. Documents fully covered by repeats are dropped.
    """

    def remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
        retained = _iter_retained_parts(texts, spans)
        return pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in retained
            ]
        )

    name = unique_column_name(docs, "repeats")
    repeats = col(name)
    has_no_repeats = size(repeats) == 0
    first_span = get(repeats, 0)
    df = find_repeats(docs, min_bytes, name)
    df = df.filter(
        has_no_repeats | (first_span.stop - first_span.start < octet_length("text"))
    )
    deduped_text = when(has_no_repeats, col("text")).otherwise(
        shards.map_text_shards(remove_spans, "string", repeats)
    )
    return df.withColumn("text", deduped_text).drop(name)


def bytes_outside_repeats(repeats: Column) -> Column:
    """Return the exact bytes of ``text`` outside ``repeats``, even if that splits a character."""

    def remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _iter_retained_parts(texts, spans)]
        )

    return shards.map_text_shards(remove_spans, "binary", repeats)


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, name: str = "repeats"
) -> DataFrame:
    """Add column ``name`` with the maximal UTF-8 byte spans covered by windows that occur earlier.

    Earlier means in an earlier document, or at a lower offset in the same one, overlaps included.
    Windows never cross documents, so a null, empty or short text has no repeats. Rows with the
    same id and text are treated as one document: neither counts as earlier than the other.
    """
    if not 2 <= min_bytes <= _CACHED_WINDOWS:
        raise ValueError(f"min_bytes must be between 2 and {_CACHED_WINDOWS}")
    texts = select_keyed_texts(docs).filter(length("text") >= min_bytes)
    with scratch_tables(docs.sparkSession) as save:
        candidates = save(_find_candidate_windows(texts, min_bytes))
        segments = save(
            _keep_first_occurrence(_extract_span_bytes(candidates, texts, min_bytes))
        )
        # A candidate window is a duplicate unless it is in the earliest of its identical pieces.
        # In that case it is a duplicate only if suffix ranking finds an earlier occurrence.
        deltas = [
            _boundary_deltas(candidates.select("doc", inline("spans")), "start", "stop")
        ]
        pieces_to_rank = []
        for choices in _anchor_offset_counts(min_bytes):
            pieces = save(_deduplicate_pieces(segments, min_bytes, choices))
            segments = pieces.filter("hot")
            deltas.append(_boundary_deltas(pieces.filter("not hot"), "stop", "start"))
            pieces_to_rank.append(pieces.filter("not hot and bytes is not null"))
            if segments.isEmpty():
                break
        deltas.append(
            _find_duplicate_windows(union_all(pieces_to_rank), min_bytes, save)
        )
        duplicate_windows = materialize(_deltas_to_spans(union_all(deltas)))
    return with_covered_spans(docs, duplicate_windows, min_bytes, name)


def prefix_lengths(window: int) -> list[int]:
    """Return the prefix length ranked in each round, e.g. 25, 50 and 100 for a 100-byte window."""
    return (
        [window]
        if window <= SEED_BYTES
        else [*prefix_lengths((window + 1) // 2), window]
    )


def find_tied_suffixes(pieces: DataFrame, window: int) -> DataFrame:
    """Find suffixes that share their first ``window`` bytes with another, using prefix doubling.

    ``pieces`` has ``anchor``, ``bytes`` and the ``position`` of the first byte. The result has each
    tied suffix's ``position`` and ``rank``, which is the minimum position in its tied group.

    If positions increase with the anchor, so does the leading key of every sort. Each sort then
    only reorders rows within one anchor, which are contiguous in memory.
    """
    lengths = prefix_lengths(window)
    strides = [longer - shorter for shorter, longer in pairwise(lengths)]
    offset = col("offset")
    num_windows = col("windows")

    seed_offsets = [
        sequence(lit(shift), num_windows + shift - 1)
        for shift in _rank_offsets(strides)
    ]
    suffixes = (
        pieces.withColumn("windows", _window_count(window))
        .withColumn("offset", explode(array_distinct(concat(*seed_offsets))))
        .withColumn("position", col("position") + offset)
        .withColumn("prefix", substring("bytes", offset + 1, lengths[0]))
    )
    lead_key = col("anchor").bitwiseXOR(shiftrightunsigned(xxhash64("prefix"), 32))
    suffixes = _rerank(suffixes.withColumn("lead_key", lead_key), "lead_key", "prefix")
    for round_number, stride in enumerate(strides, 1):
        stride_window = Window.partitionBy(
            col("position") - offset + offset % stride, "anchor"
        )
        stride_window = stride_window.orderBy("position")
        is_adjacent = lead("offset").over(stride_window) == offset + stride
        next_rank = when(is_adjacent, lead("rank").over(stride_window))
        shifts = _rank_offsets(strides[round_number:])
        is_needed = reduce(
            or_, (offset.between(shift, num_windows + shift - 1) for shift in shifts)
        )
        rank_pairs = suffixes.withColumn("next_rank", next_rank).filter(
            isnotnull("next_rank") & is_needed
        )
        suffixes = _rerank(rank_pairs, "rank", "next_rank")
    return suffixes.select("position", "rank")


def _rerank(suffixes: DataFrame, *key: str) -> DataFrame:
    """Assign the same rank to suffixes with equal ``key`` and drop the unique ones."""
    key_window = Window.partitionBy(*key, "anchor")
    rank = F.min("position").over(key_window)
    count = F.count("*").over(key_window)
    passthrough_cols = ["anchor", "position", "offset", "windows"]
    ranked = suffixes.select(
        *passthrough_cols, rank.alias("rank"), count.alias("equals")
    )
    return ranked.filter("equals > 1").drop("equals")


def _rank_offsets(strides: Sequence[int]) -> list[int]:
    """Return the offsets within a window whose ranks are needed for the remaining ``strides``."""
    return reduce(
        lambda acc, stride: acc + [offset + stride for offset in acc], strides, [0]
    )


def _find_duplicate_windows(pieces: DataFrame, window: int, save: Save) -> DataFrame:
    """Return :func:`_boundary_deltas` for the windows in ``pieces`` that match an earlier one."""
    max_piece_bytes = _PERIODIC_WINDOWS + 2 * window
    num_partitions = _estimate_num_partitions(pieces)
    sorted_pieces = pieces.repartition(num_partitions, "anchor").sortWithinPartitions(
        "anchor", "doc", "start"
    )
    indexed_pieces = save(
        sorted_pieces.withColumn("piece", monotonically_increasing_id())
    )
    positioned = indexed_pieces.select(
        "anchor", "bytes", (col("piece") * max_piece_bytes).alias("position")
    )
    positioned = positioned.repartition(num_partitions, "anchor").sortWithinPartitions(
        "position"
    )
    tied_suffixes = find_tied_suffixes(positioned, window)

    duplicates = tied_suffixes.filter("rank < position").selectExpr(
        f"position div {max_piece_bytes} as piece",
        f"int(position % {max_piece_bytes}) as start",
    )
    deltas = _runs_to_deltas(duplicates)
    doc_deltas = deltas.join(
        indexed_pieces.select("piece", "doc", "start").hint("merge"), "piece"
    )
    return _boundary_deltas(
        doc_deltas,
        "if(step > 0, start + edge, null)",
        "if(step < 0, start + edge, null)",
    )


def _runs_to_deltas(windows: DataFrame) -> DataFrame:
    """Return a +1 or -1 ``step`` at each ``edge`` of a ``piece``'s runs of consecutive starts.

    The starts are packed into bitmasks, so most pieces are shuffled as a single row.
    """
    bit_expr = f"start % {_MASK_BITS}"
    bit_positions = windows.selectExpr(
        "piece", f"start - {bit_expr} as first", f"{bit_expr} as bit"
    )
    masks = aggregate(
        bit_positions, ["piece", "first"], mask="bit_or(shiftleft(1L, bit))"
    )
    bits = masks.selectExpr("*", f"explode(sequence(0, {_MASK_BITS})) as bit")
    step_expr = "int(getbit(mask, bit)) - int(getbit(shiftleft(mask, 1), bit)) as step"
    return bits.selectExpr("piece", "first + bit as edge", step_expr).filter(
        "step != 0"
    )


def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``doc``'s ``spans`` of window starts whose anchor occurs more than once."""
    choices = _anchor_offset_counts(window)[0]

    def compute_fingerprints(batch: pa.RecordBatch) -> ShardFingerprints:
        shard = shards.Shard.of_bytes(batch["text"].to_pylist())
        starts, stops, anchors = _find_anchor_runs(shard, window, choices)
        all_runs_mask = np.ones(len(starts), bool)
        return ShardFingerprints(
            shard.bounds, starts, stops - starts, anchors, anchors, all_runs_mask
        )

    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    return find_matching_spans(
        texts, compute_fingerprints, 2 * total_bytes // (choices + 1), np.uint32
    )


def _anchor_offset_counts(window: int) -> list[int]:
    """Count the possible start offsets for successively longer anchors, up to the full window."""
    choices = [window // 3 + 1]
    while choices[-1] > 1:
        choices.append(max(1, choices[-1] // 5))
    return choices


def _find_anchor_runs(
    shard: shards.Shard, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the start, stop and anchor hash of each run of windows sharing an anchor position."""
    is_valid_start = np.ones(len(shard.units), bool)
    tail_lengths = np.minimum(np.diff(shard.bounds), window)
    is_valid_start[
        shards.concat_ranges(shard.bounds[1:] - tail_lengths, tail_lengths)
    ] = False
    units = np.append(shard.units, np.zeros(window - 1, np.uint8))
    anchor_length = window - choices + 1

    starts, positions, last_position = [], [], -1
    for chunk_start in range(0, len(is_valid_start), _CACHED_WINDOWS):
        hashes = shards.rolling_minimizer_hashes(
            units[chunk_start : chunk_start + _CACHED_WINDOWS + window - 1],
            anchor_length,
        )
        # Pack the position into the low bits, so the minimum gives the argmin (leftmost on ties).
        packed = hashes & 0xFFFF0000 | np.arange(len(hashes), dtype=np.uint32)
        min_offsets = (
            shards.rolling_reduce(packed, choices, np.minimum) & 0xFFFF
        ).view(np.int32)
        chunk_positions = np.where(
            is_valid_start[chunk_start : chunk_start + _CACHED_WINDOWS],
            min_offsets + chunk_start,
            -1,
        )
        change_points = np.flatnonzero(shards.group_start_mask(chunk_positions))[
            int(chunk_positions[0] == last_position) :
        ]
        starts.append(change_points + chunk_start)
        positions.append(chunk_positions[change_points])
        last_position = chunk_positions[-1]
    starts = np.concatenate(starts)
    positions = np.concatenate(positions, dtype=np.intp)
    valid_runs = np.flatnonzero(positions >= 0)
    return (
        starts[valid_runs],
        starts[valid_runs + 1],
        shards.hashes_at(units, positions[valid_runs], anchor_length),
    )


def _extract_span_bytes(windows: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return the ``bytes`` covered by each span of ``windows``, with its ``doc`` and ``start``."""

    def extract_segment(span: Column) -> Column:
        span_bytes = substring(
            "text", span.start + 1, span.stop - span.start + window - 1
        )
        return struct(span.start.alias("start"), span_bytes.alias("bytes"))

    joined = texts.join(windows.hint("merge"), "doc")
    return joined.select("doc", inline_outer(transform("spans", extract_segment)))


def _deduplicate_pieces(segments: DataFrame, window: int, choices: int) -> DataFrame:
    """Keep the earliest of identical pieces, with its ``anchor``, ``doc``, ``start`` and ``stop``.

    A piece keeps its ``bytes`` only if its anchor may recur, in another piece or within itself. It
    is flagged ``hot`` if it must be split again. All of this takes a single sort by anchor.
    """
    segments = segments.select("doc", "start", "bytes")
    repartitioned = segments.repartition(
        _estimate_num_partitions(segments), "doc", "start"
    )
    schema = "anchor long, periodic boolean, bytes binary, doc binary, start int"
    split_into_pieces = partial(_cut, window=window, choices=choices)
    pieces = repartitioned.sortWithinPartitions("doc", "start").mapInArrow(
        split_into_pieces, schema
    )
    find_anchors = partial(_extract_anchors, window=window, choices=choices)
    anchors = segments.select("bytes").mapInArrow(find_anchors, "anchor long")
    pieces = _salt_hot_anchors(pieces, anchors)

    anchor_window = Window.partitionBy("anchor", "salt")
    is_duplicate = (
        lag("bytes")
        .over(anchor_window.orderBy("bytes", "doc", "start"))
        .eqNullSafe(col("bytes"))
    )
    deduped = pieces.withColumn("is_copy", is_duplicate).filter("not is_copy")
    group_size = col("size")
    is_salted = isnotnull("salt")
    return deduped.withColumn("size", F.count("*").over(anchor_window)).select(
        "anchor",
        "doc",
        "start",
        (col("start") + _window_count(window)).alias("stop"),
        when(is_salted | (group_size > 1) | col("periodic"), col("bytes")).alias(
            "bytes"
        ),
        ((is_salted | (group_size > HOT_ANCHOR_PIECES)) & lit(choices > 1)).alias(
            "hot"
        ),
    )


def _salt_hot_anchors(pieces: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``salt``: a hash of the bytes for anchors that could overload a task, otherwise null.

    All ``anchors`` are counted in a few hash slots per task, so the counts combine map-side before
    the shuffle. The number of hot slots, which are broadcast, is bounded by the task count.
    """
    slot = pmod(
        "anchor", lit(_SLOTS_PER_TASK * get_shuffle_partitions(pieces.sparkSession))
    )
    hot_slots = hot_keys(anchors.select(slot.alias("slot")), ["slot"])
    if hot_slots is None:
        return pieces.withColumn("salt", lit(None).cast("long"))
    joined = pieces.join(broadcast(hot_slots), slot == col("slot"), "left")
    salt = when(isnotnull("slot"), xxhash64("bytes"))
    return joined.select(*pieces.columns, salt.alias("salt"))


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in shards.split_into_shards(batch["bytes"]):
            shard = shards.Shard.of_bytes(batch["bytes"][rows].to_pylist())
            *_, anchors = _find_anchor_runs(shard, window, choices)
            yield pa.record_batch({"anchor": anchors.view(np.int64)})


def _cut(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted segments into pieces, emitting only the first of identical pieces per shard."""
    for batch in batches:
        for rows in shards.split_into_shards(batch["bytes"]):
            segments = batch[rows]
            shard = shards.Shard.of_bytes(segments["bytes"].to_pylist())
            starts, stops, anchors = _find_anchor_runs(shard, window, choices)
            segment_indices = shards.find_text_indices(shard.bounds, starts)
            offsets = starts - shard.bounds[segment_indices]
            is_piece_start = shards.group_start_mask(
                segment_indices, anchors, offsets // _PERIODIC_WINDOWS
            )
            is_piece_end = np.roll(is_piece_start, -1)
            segment_indices, ends = (
                segment_indices[is_piece_start],
                stops[is_piece_end] + window - 1,
            )
            data = shard.units.tobytes()
            pieces = [
                data[start:end]
                for start, end in zip(starts[is_piece_start].tolist(), ends.tolist())
            ]
            doc_offsets = (
                segments["start"].to_numpy()[segment_indices] + offsets[is_piece_start]
            )
            piece_batch = pa.record_batch(
                {
                    "anchor": anchors[is_piece_start].view(np.int64),
                    "periodic": ~is_piece_end[is_piece_start],
                    "bytes": pa.array(pieces, pa.binary()),
                    "doc": segments["doc"].take(segment_indices),
                    "start": doc_offsets.astype(np.int32),
                }
            )
            yield piece_batch.filter(shards.first_occurrence_mask(piece_batch["bytes"]))


def _keep_first_occurrence(segments: DataFrame) -> DataFrame:
    """Deduplicate on ``bytes``, keeping the earliest ``doc`` and ``start``."""
    earliest = segments.groupBy("bytes").agg(
        F.min(struct("doc", "start")).alias("place")
    )
    return earliest.select("bytes", "place.*")


def _window_count(window: int) -> Column:
    return length("bytes") - window + 1


def _estimate_num_partitions(segments: DataFrame) -> int:
    total_bytes = segments.agg(F.sum(length("bytes"))).first()[0] or 0
    return max(
        get_shuffle_partitions(segments.sparkSession),
        total_bytes // TEXT_BYTES_PER_TASK,
    )


def _boundary_deltas(rows: DataFrame, up_expr: str, down_expr: str) -> DataFrame:
    """Select the offsets, given as SQL, where a ``doc``'s coverage count goes ``up`` and ``down``.

    Incrementing at a span's start adds the span; incrementing at its stop subtracts it.
    """
    return rows.selectExpr("doc", f"{up_expr} as up", f"{down_expr} as down")


def _deltas_to_spans(deltas: DataFrame) -> DataFrame:
    """Build the ``spans`` of each ``doc`` from deltas whose running sum is always 0 or 1."""

    def collect_edges(step: int) -> Column:
        return sort_array(collect_list(when(col("step") == step, col("edge"))))

    # Deltas that cancel out come from different tasks, so map-side aggregation would not help.
    unpivoted = deltas.repartition("doc").selectExpr(
        "doc", "stack(2, up, 1, down, -1) as (edge, step)"
    )
    net_deltas = aggregate(
        unpivoted.dropna(), ["doc", "edge"], step="sum(step)"
    ).filter("step != 0")
    boundaries = net_deltas.groupBy("doc").agg(
        collect_edges(1).alias("start"), collect_edges(-1).alias("stop")
    )
    return boundaries.select("doc", arrays_zip("start", "stop").alias("spans"))


def _iter_retained_parts(
    texts: list[bytes], repeats: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts, repeats.to_pylist()):
        yield split_outside_spans(
            text, ((span["start"], span["stop"]) for span in spans)
        )
