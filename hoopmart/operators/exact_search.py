"""Exact top-k cosine similarity search for a batch of queries over a corpus of any size.

Each task scores its rows against a block of queries with one matrix multiplication and emits only
the top-k candidates. Each query block is broadcast, and the corpus is scanned in place once per
block. The corpus is never shuffled or copied.

``queries`` must have a ``question_id``, a positive ``top_k`` and a valid ``embedding``. The corpus
must have a valid ``embedding`` of the same dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoopmart.functions.vectors import cosine_similarity_matrix, to_matrix
from hoopmart.operators.keys import aggregate, top_n_per_key, union_all

QUESTIONS_PER_BLOCK = 4096
# Up to this top_k, Spark applies the window group limit in each task, before the shuffle.
SHALLOW_TOP_K = 1000
MAX_SCORES_PER_BATCH = 1 << 21
SIMILARITY_SCALE = 1_000_000

_COSINE_SENTINEL = -2.0
_SCORE_SCHEMA = "question_id bigint, top_k bigint, similarity double, cosine double"


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries that are scored together."""

    ids: np.ndarray
    top_k: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> _QueryBlock:
        vectors = to_matrix(queries["embedding"]) if len(queries) else np.empty((0, 0))
        return cls(
            queries["question_id"].to_numpy(), queries["top_k"].to_numpy(), vectors
        )

    def slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split corpus batches into slices whose score matrix fits in memory."""
        if len(self.ids):
            max_rows = max(1, MAX_SCORES_PER_BATCH // len(self.ids))
            for batch in batches:
                yield from (
                    batch.slice(i, max_rows) for i in range(0, len(batch), max_rows)
                )

    def listed_in(self, question_ids: pa.ListArray) -> np.ndarray:
        """Return a (query, row) mask that is true where the row's list contains the query's id."""
        query_idx = (
            pc.index_in(question_ids.flatten(), pa.array(self.ids))
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = pc.list_parent_indices(question_ids).to_numpy()
        mask = np.zeros((len(self.ids), len(question_ids)), bool)
        mask[query_idx[query_idx >= 0], row_idx[query_idx >= 0]] = True
        return mask

    def no_floor(self) -> np.ndarray:
        return np.full(len(self.ids), -SIMILARITY_SCALE)

    def candidates(
        self, rows: pa.RecordBatch, scores: np.ndarray, thresholds: np.ndarray
    ) -> pa.RecordBatch:
        """Return the ``top_k`` of ``rows`` for each query, breaking ties by row order.

        ``thresholds`` holds, per query, a scaled similarity that at least ``top_k`` earlier rows
        have reached. Rows below it are pruned, and the array is updated in place.
        """
        scaled = np.trunc(scores * SIMILARITY_SCALE + np.copysign(0.5, scores)).astype(
            np.int64
        )
        sort_keys = np.arange(len(rows)) - scaled * len(rows)
        max_k = int(min(self.top_k.max(), len(rows)))
        top_idx = np.argpartition(sort_keys, max_k - 1)[:, :max_k]
        top_idx = np.take_along_axis(
            top_idx, np.take_along_axis(sort_keys, top_idx, 1).argsort(), 1
        )
        top_scores = np.take_along_axis(scaled, top_idx, 1)

        full_idx = np.flatnonzero(self.top_k <= max_k)
        thresholds[full_idx] = np.maximum(
            thresholds[full_idx], top_scores[full_idx, self.top_k[full_idx] - 1]
        )
        is_candidate = (np.arange(max_k) < self.top_k[:, None]) & (
            top_scores >= thresholds[:, None]
        )
        query_idx = np.nonzero(is_candidate)[0]
        row_idx = top_idx[is_candidate]
        score_cols = {
            "question_id": self.ids[query_idx],
            "top_k": self.top_k[query_idx],
            "similarity": scaled[query_idx, row_idx] / SIMILARITY_SCALE,
            "cosine": scores[query_idx, row_idx],
        }
        return pa.record_batch(
            score_cols | dict(zip(rows.schema.names, rows.take(row_idx).columns))
        )


_Kernel = Callable[[_QueryBlock, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_top_k_rows(
    queries: DataFrame,
    corpus: DataFrame,
    tie_breakers: Sequence[str],
    block_size: int = QUESTIONS_PER_BLOCK,
) -> DataFrame:
    """Return the ``top_k`` corpus rows per query, by ``similarity`` and then ``tie_breakers``."""
    columns = list(tie_breakers)

    def kernel(
        block: _QueryBlock, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        thresholds = block.no_floor()
        for rows in block.slices(batches):
            rows = rows.sort_by([(column, "ascending") for column in columns])
            scores = cosine_similarity_matrix(
                block.vectors, to_matrix(rows["embedding"])
            )
            yield block.candidates(rows.select(columns), scores, thresholds)

    embeddings = corpus.select(*columns, "embedding")
    hits = union_all(
        _rank_hits(candidates, ["question_id"], columns, max_k)
        for candidates, max_k in _scan_corpus(
            queries, embeddings, columns, kernel, block_size
        )
    )
    return hits.select("question_id", "hit_no", *columns, "similarity", "cosine")


def find_top_k_entities(
    queries: DataFrame,
    corpus: DataFrame,
    group_col: str,
    entity_col: str,
    only_for: str | None = None,
    block_size: int = QUESTIONS_PER_BLOCK,
) -> DataFrame:
    """Return the ``top_k`` distinct entities per query and group, each scored by its best row.

    ``only_for`` optionally names an array column of the question ids each row is eligible for.
    """

    def kernel(
        block: _QueryBlock, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        thresholds_by_group = {}
        for batch in block.slices(batches):
            for group in pc.unique(batch[group_col]):
                rows = batch.filter(pc.equal(batch[group_col], group)).sort_by(
                    entity_col
                )
                entity_offsets = np.unique(
                    rows[entity_col].to_numpy(), return_index=True
                )[1]
                scores = cosine_similarity_matrix(
                    block.vectors, to_matrix(rows["embedding"])
                )
                if only_for:
                    scores[~block.listed_in(rows[only_for])] = _COSINE_SENTINEL
                yield block.candidates(
                    rows.select([group_col, entity_col]).take(entity_offsets),
                    np.maximum.reduceat(scores, entity_offsets, axis=1),
                    thresholds_by_group.setdefault(group, block.no_floor()),
                )

    embeddings = corpus.select(
        group_col, entity_col, "embedding", *([only_for] if only_for else [])
    )
    key = ["question_id", "top_k", group_col, entity_col]
    hits = []
    for candidates, max_k in _scan_corpus(
        queries, embeddings, [group_col, entity_col], kernel, block_size
    ):
        entities = aggregate(candidates, key, similarity="max(similarity)")
        hits.append(
            _rank_hits(entities, ["question_id", group_col], [entity_col], max_k)
        )
    return union_all(hits).select(
        "question_id", group_col, "hit_no", entity_col, "similarity"
    )


def _scan_corpus(
    queries: DataFrame,
    corpus: DataFrame,
    passthrough_cols: list[str],
    kernel: _Kernel,
    block_size: int,
) -> Iterator[tuple[DataFrame, int]]:
    """Run ``kernel`` over the corpus for each query block.

    Yields the block's candidates, including ``passthrough_cols``, and its maximum ``top_k``.
    """
    fields = (
        StructType.fromDDL(_SCORE_SCHEMA).fields
        + corpus.select(passthrough_cols).schema.fields
    )
    schema = StructType(fields).toNullable()

    def scan(block: pa.Table) -> tuple[DataFrame, int]:
        block_bc = corpus.sparkSession.sparkContext.broadcast(block)
        candidates = corpus.mapInArrow(
            lambda rows: kernel(_QueryBlock.of(block_bc.value), rows), schema
        )
        return candidates, pc.max(block["top_k"]).as_py() or 1

    return (scan(block.toArrow()) for block in _split_into_blocks(queries, block_size))


def _split_into_blocks(queries: DataFrame, block_size: int) -> list[DataFrame]:
    """Split ``queries`` into one or more blocks of about ``block_size`` rows.

    Queries with a ``top_k`` above ``SHALLOW_TOP_K`` go into separate blocks.
    """
    is_large_k = f"top_k > {SHALLOW_TOP_K}"
    predicates = [f"not {is_large_k}", is_large_k]
    query_counts = queries.selectExpr(
        *(f"count_if({predicate})" for predicate in predicates)
    ).first()
    block_counts = (math.ceil(num_queries / block_size) for num_queries in query_counts)
    blocks = [
        queries.filter(
            f"{predicate} and pmod(hash(question_id), {num_blocks}) = {block_idx}"
        )
        for predicate, num_blocks in zip(predicates, block_counts)
        for block_idx in range(num_blocks)
    ]
    return blocks or [queries]


def _rank_hits(
    candidates: DataFrame, key: Sequence[str], tie_breakers: Sequence[str], max_k: int
) -> DataFrame:
    order_by = f"similarity desc, {', '.join(tie_breakers)}"
    return top_n_per_key(candidates, key, order_by, max_k, position="hit_no").filter(
        "hit_no <= top_k"
    )
