"""Benchmark decontamination using suffix arrays of the training text.

Each task builds a word-level suffix array over a shard of documents and binary-searches it for
every suffix of every benchmark item. The search finds all occurrences of each item's windows
(n-grams), then continues to the item's longest verbatim match. The corpus is not shuffled: the
benchmark is broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    struct,
)

from hoopmart.llm import shards
from hoopmart.llm.corpus import doc_key, select_keyed_rows, text_bytes
from hoopmart.llm.scratch import materialize
from hoopmart.operators.keys import union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 << 20

_SEARCH_RESULT_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, items: array<string>,"
    " longest: array<struct<n_words: long, item_id: string, item_word: long, doc_word: long>>>"
)


@dataclass(frozen=True)
class OverlapResult:
    """The result of :func:`find_overlap` on ``docs``, with one DataFrame per benchmark block."""

    docs: DataFrame
    found: list[DataFrame]

    def by_document(self, min_hit_percent: float = MIN_HIT_PERCENT) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``hit_words``, ``items`` and ``contaminated`` per row.

        ``hit_words`` holds the positions of the words covered by a matching window of any item,
        and ``items`` holds the sorted ids of those items as strings. A document with a hit is
        contaminated if the hits cover at least ``min_hit_percent`` of its words.
        """
        word_counts_df = self.found[0].select("doc", "doc_id", "n_words")
        return word_counts_df.join(
            self._hits(min_hit_percent).hint("merge"), "doc", "left"
        ).selectExpr(
            "doc_id",
            "n_words",
            "coalesce(hit_words, array()) as hit_words",
            "coalesce(items, array()) as items",
            "contaminated is true as contaminated",
        )

    def clean_documents(self, min_hit_percent: float = MIN_HIT_PERCENT) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, preserving the schema."""
        contaminated_df = (
            self._hits(min_hit_percent).filter("contaminated").select("doc")
        )
        return (
            select_keyed_rows(self.docs)
            .join(contaminated_df, "doc", "left_anti")
            .select("row.*")
        )

    def longest_matches(self) -> DataFrame:
        """Return the length (``n_words``) and one location of each item's longest verbatim match.

        The match starts at ``item_word`` in the item and ``doc_word`` in ``doc_id``. It may be
        shorter than a window. Items that share no words with the corpus are omitted.
        """
        matches_df = union_all(self.found).select("doc_id", inline("longest"))
        longest_match = F.max(
            struct("n_words", "doc_id", "doc_word", "item_word")
        ).alias("best")
        return (
            matches_df.groupBy("item_id").agg(longest_match).select("item_id", "best.*")
        )

    def _hits(self, min_hit_percent: float) -> DataFrame:
        agg_exprs = (
            array_sort(array_distinct(flatten(collect_set(name)))).alias(name)
            for name in ("hit_words", "items")
        )
        hits_df = union_all(self.found).filter("size(items) > 0")
        hits_df = hits_df.groupBy("doc", "n_words").agg(*agg_exprs)
        is_contaminated = 100 * F.size("hit_words").cast(
            "long"
        ) >= min_hit_percent * col("n_words")
        return materialize(
            hits_df.select(
                "doc", "hit_words", "items", is_contaminated.alias("contaminated")
            )
        )


def find_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> OverlapResult:
    """Search ``docs_df`` for the items in ``benchmark_df``, which has ``item_id`` and ``text``.

    Matching ignores ASCII case and punctuation. A window is ``window_words`` consecutive words of
    an item, or the entire item if it is shorter. Null texts and texts without words never match,
    on either side. Rows with the same ``item_id`` count as one item, and a null id is treated as
    an empty string. The corpus is scanned once per ``block_bytes`` of benchmark data, which bounds
    the broadcast size.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def search_block(ids: list[str], texts: list[bytes]) -> DataFrame:
        tokenized = shards.TokenizedShard.plain(texts)
        vocabulary = tokenized.spelled().unique()
        encoded_items = (
            pa.array(ids, pa.string()),
            vocabulary,
            *_encode_with_separators(tokenized, vocabulary),
        )
        broadcast_items = docs_df.sparkSession.sparkContext.broadcast(encoded_items)
        result_col = shards.map_text_shards(
            lambda shard: _search_shard(shard, window_words, *broadcast_items.value),
            _SEARCH_RESULT_SCHEMA,
        )
        results_df = docs_df.select(
            doc_key().alias("doc"), "doc_id", result_col.alias("found")
        )
        results_df = materialize(results_df.select("doc", "doc_id", "found.*"))
        broadcast_items.unpersist()
        return results_df

    return OverlapResult(
        docs_df,
        [
            search_block(*block)
            for block in _iter_benchmark_blocks(benchmark_df, block_bytes)
        ],
    )


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of the non-zero ``tokens``, sorted by their suffix up to the next zero.

    The last token must be zero. Zeros are separators with distinct ranks below all other tokens,
    so prefix doubling stops once it exceeds the longest repeated sequence without a separator.
    """
    suffix_array = np.flatnonzero(tokens)
    rank = np.arange(len(tokens))
    tied = np.arange(len(suffix_array))
    keys = tokens[suffix_array]
    offset = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = shards.group_start_mask(keys[sort_order])
        rank[suffix_array[tied]] = len(tokens) + np.maximum.accumulate(
            tied * is_group_start
        )
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (rank[suffix_array[tied]] - len(tokens)) << 32 | rank[
            suffix_array[tied] + offset
        ]
        offset *= 2
    return suffix_array


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Yield the ids and texts of whole items in one or more blocks of about ``block_bytes``."""
    item_id_col = coalesce(col("item_id").cast("string"), lit(""))
    ids, texts, size = [], [], 0
    for item_id, text in benchmark_df.select(
        item_id_col, text_bytes()
    ).toLocalIterator():
        if size >= block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        size += len(item_id) + len(text) + 1
    yield ids, texts


def _encode_with_separators(
    shard: shards.TokenizedShard, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids, with a zero separator after each text, and each text's start offset."""
    tokens = np.insert(shard.numbers_in(vocabulary), shard.bounds[1:], 0)
    return tokens, shard.bounds + np.arange(len(shard.bounds))


def _search_shard(
    texts: list[bytes],
    window: int,
    item_ids: pa.Array,
    vocabulary: pa.Array,
    item_tokens: np.ndarray,
    item_bounds: np.ndarray,
) -> pa.Array:
    """Return each text's hit positions and matched items, and the shard's longest matches."""
    tokens, bounds = _encode_with_separators(
        shards.TokenizedShard.plain(texts), vocabulary
    )
    suffix_array = build_suffix_array(tokens)
    window_sizes = np.minimum(np.diff(item_bounds) - 1, window)

    hit_mask = np.zeros(len(tokens), bool)
    doc_item_pairs = [np.zeros((2, 0), np.int64)]
    longest = np.zeros((3, len(item_ids)), np.int64)
    for length, suffixes, low, high in _iter_matching_ranges(
        tokens, suffix_array, item_tokens
    ):
        items = shards.find_text_indices(item_bounds, suffixes)
        longest[:, items] = (
            np.full_like(items, length),
            suffixes - item_bounds[items],
            suffix_array[low],
        )
        if (is_full_window := window_sizes[items] == length).any():
            range_items, starts, stops = np.unique(
                [items[is_full_window], low[is_full_window], high[is_full_window]],
                axis=1,
            )
            positions = suffix_array[shards.concat_ranges(starts, stops - starts)]
            for offset in range(length):
                hit_mask[positions + offset] = True
            doc_item_pairs.append(
                [
                    shards.find_text_indices(bounds, positions),
                    np.repeat(range_items, stops - starts),
                ]
            )

    hit_words = np.flatnonzero(hit_mask)
    hit_docs = shards.find_text_indices(bounds, hit_words)
    docs, items = shards.distinct_pairs(*np.hstack(doc_item_pairs))
    matched_items = np.flatnonzero(longest[0])
    matched_items = matched_items[np.argsort(longest[2, matched_items])]
    lengths, item_words, positions = longest[:, matched_items]
    matched_docs = shards.find_text_indices(bounds, positions)
    matches = shards.to_struct_array(
        n_words=lengths,
        item_id=item_ids.take(matched_items),
        item_word=item_words,
        doc_word=positions - bounds[matched_docs],
    )
    return shards.to_struct_array(
        n_words=np.diff(bounds) - 1,
        hit_words=shards.to_list_array(
            hit_docs, len(texts), hit_words - bounds[hit_docs]
        ),
        items=shards.to_list_array(docs, len(texts), item_ids.take(items)),
        longest=shards.to_list_array(matched_docs, len(texts), matches),
    )


def _iter_matching_ranges(
    tokens: np.ndarray, suffix_array: np.ndarray, query_tokens: np.ndarray
) -> Iterator[tuple]:
    """Narrow the ``suffix_array`` range for every suffix of ``query_tokens``, one word at a time.

    Yields each match length, the suffixes that match for that many words, and their ranges.
    """
    suffixes = np.flatnonzero(query_tokens)
    first_tokens = tokens[suffix_array]
    low, high = (
        np.searchsorted(first_tokens, query_tokens[suffixes], side)
        for side in ("left", "right")
    )
    length = 1
    while (has_match := low < high).any():
        suffixes, low, high = suffixes[has_match], low[has_match], high[has_match]
        yield length, suffixes, low, high
        has_next = query_tokens[suffixes + length] > 0
        suffixes, low, high = suffixes[has_next], low[has_next], high[has_next]
        next_tokens = query_tokens[suffixes + length]
        low = _lower_bound(tokens[length:], suffix_array, next_tokens, low, high)
        high = _lower_bound(tokens[length:], suffix_array, next_tokens + 1, low, high)
        length += 1


def _lower_bound(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary-search each ``suffix_array`` range for the first entry with a token >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = tokens[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
