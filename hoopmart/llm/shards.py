"""Vectorized NumPy helpers for processing text in shards of a few megabytes within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hoopmart.llm.corpus import text_bytes

SHARD_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Table for `bytes.translate`: lowercases A-Z and maps non-alphanumeric ASCII to a space.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class Shard:
    """The concatenated bytes or code points of several texts. Text ``i`` starts at ``bounds[i]``."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> Shard:
        """Build a shard from the bytes of ``texts``, appending a newline to each text."""
        units = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        return cls(units, lengths_to_offsets([len(text) + 1 for text in texts]))

    @classmethod
    def of_characters(cls, texts: Sequence[bytes]) -> Shard:
        """Build a shard from the code points of ``texts``, appending a newline to each text."""
        decoded = [text.decode(errors="replace") for text in texts]
        units = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), "<u4")
        return cls(
            units.astype(np.intp),
            lengths_to_offsets([len(text) + 1 for text in decoded]),
        )

    def mapped(self, func: Callable[[str], int], dtype: type[np.integer]) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        counts = np.bincount(self.units)
        lookup = np.zeros(len(counts), dtype)
        lookup[counts > 0] = [
            func(chr(code_point)) for code_point in np.flatnonzero(counts)
        ]
        return lookup[self.units]


@dataclass(frozen=True)
class TokenizedShard:
    """A byte shard split into words. The first word of text ``i`` has index ``bounds[i]``."""

    shard: Shard
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def spaced(cls, texts: Sequence[bytes]) -> TokenizedShard:
        """Tokenize on ASCII whitespace, without normalization."""
        shard = Shard.of_bytes(texts)
        starts, stops = runs(_is_word_byte(shard.units))
        return cls(shard, starts, stops, np.searchsorted(starts, shard.bounds))

    @classmethod
    def plain(cls, texts: Sequence[bytes]) -> TokenizedShard:
        """Lowercase A-Z and tokenize on non-alphanumeric ASCII characters."""
        return cls.spaced([text.translate(NORMALIZATION_TABLE) for text in texts])

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based index in ``vocabulary``, or 0 if it is out of vocabulary."""
        indices = pc.index_in(self.spelled(), value_set=vocabulary)
        return indices.fill_null(-1).to_numpy() + 1

    def spelled(self) -> pa.Array:
        word_bytes = self.shard.units[_is_word_byte(self.shard.units)]
        return to_binary_array(word_bytes, lengths_to_offsets(self.stops - self.starts))

    def hashes(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        windows = _uint64_windows(self.shard.units)

        def hash_chunks(offsets: np.ndarray, stops: np.ndarray) -> np.ndarray:
            remaining = (stops - offsets).astype(np.uint64)
            chunks = windows[offsets] << 8 * (8 - np.minimum(remaining, 8))
            return mix64(mix64(chunks + mix64(mix64(remaining + (seed << 32)))))

        word_hashes = hash_chunks(self.starts, self.stops)
        long_words = np.flatnonzero(self.stops - self.starts > 8)
        extra_chunk_counts = (self.stops[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        np.add.at(
            word_hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + 8 * concat_ranges(1, extra_chunk_counts),
                self.stops[word_indices],
            ),
        )
        return word_hashes


def _is_word_byte(units: np.ndarray) -> np.ndarray:
    return (units != 32) & ((units < 9) | (units > 13))


def _uint64_windows(units: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(
        len(units), "<u8", np.append(units, np.zeros(8, np.uint8)), strides=(1,)
    )


def map_text_shards(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Return a column of SQL type ``return_type``, computed by applying ``func`` to each shard.

    ``func`` receives the texts as a list of UTF-8 bytes, then the same rows of ``extra_columns``.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = (
            func(texts[rows].to_pylist(), *(column[rows] for column in columns))
            for rows in split_into_shards(texts, shard_bytes)
        )
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return arrow_udf(map_batch, return_type)(text_bytes(), *extra_columns)


def split_into_shards(texts: pa.Array, size: int = SHARD_BYTES) -> list[slice]:
    """Split a batch into row slices of about ``size`` bytes, keeping each text whole."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return [slice(*pair) for pair in pairwise([0, *split_points.tolist(), len(texts)])]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * HASH_MULTIPLIER
    values ^= values >> 29
    return values


def rolling_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining pairs of shorter windows."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = combine(values[:-step], values[step:])
        current_length += step
    return values


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``length`` values."""
    values = values.astype(np.uint64, copy=False)
    return mix64(
        rolling_reduce(values, length, lambda left, right: mix64(left) + right)
    )


def rolling_minimizer_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Return a cheap 32-bit hash of each sliding window of ``length`` bytes.

    Suitable for selecting minimizers, but too weak for equality checks.
    """
    multiplier = np.uint32(HASH_MULTIPLIER >> 32)
    sums = rolling_reduce(
        units.astype(np.uint32), length, lambda left, right: left * multiplier + right
    )
    return sums * multiplier


def hashes_at(units: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each offset in ``starts``."""
    windows = _uint64_windows(units)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes + (windows[offset:][starts] << 8 * max(0, offset + 8 - length))
        )
    return mix64(hashes)


def first_occurrence_mask(values: pa.Array) -> np.ndarray:
    """Return a mask that is true at the first occurrence of each distinct value."""
    return group_start_mask(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert item ``lengths`` to start offsets, followed by the end offset of the last item."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position, given the texts' start offsets."""
    return np.searchsorted(bounds, positions, "right") - 1


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two arrays of integers below 2^31."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[group_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > stops[:-1]
    return starts[is_new_interval], stops[np.roll(is_new_interval, -1)]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
