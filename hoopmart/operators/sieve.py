"""Bloom filter for letting unaffected rows bypass the shuffle of a join or deduplication.

A shuffled or sorted row takes many times the space it does in Parquet. So only the keys are
shuffled first, and the relevant ones are added to a blocked Bloom filter of bounded size. The
filter has no false negatives, and false positives just go through the exact operation as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hoopmart.operators.keys import aggregate

# Must be a power of two. With ten million keys, the false positive rate is about 5%.
SIEVE_WORDS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on ``key``, stored as at most ``SIEVE_WORDS`` rows of 64-bit words."""

    key: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter from ``keys``, whose types must match those of the rows to be split."""
        return cls(keys.columns, _build_bitmap_words(_hash_keys(keys, keys.columns)))

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in ``rows``, treating nulls as equal."""
        counts = aggregate(_hash_keys(rows, key), ["_hash"], _rows="count(1)")
        return cls(key, _build_bitmap_words(counts.filter("_rows > 1")))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        Rows with the same key always end up on the same side.
        """
        word_idx = _word(_hash(self.key))
        bit_mask = _bits(_hash(self.key))
        probed = rows.join(broadcast(self.words), expr(f"{word_idx} = _word"), "left")
        may_match = expr(f"(~coalesce(_bits, 0L) & {bit_mask}) = 0")
        return tuple(
            probed.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )


def _hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{_hash(key)} as _hash")


def _build_bitmap_words(hashes: DataFrame) -> DataFrame:
    bit_masks = hashes.selectExpr(
        f"{_word('_hash')} as _word", f"{_bits('_hash')} as _bits"
    )
    return aggregate(bit_masks, ["_word"], _bits="bit_or(_bits)")


def _hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _word(hash_expr: str) -> str:
    return f"({hash_expr} & {SIEVE_WORDS - 1}L)"


def _bits(hash_expr: str) -> str:
    positions = (
        f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (40, 46, 52)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"
