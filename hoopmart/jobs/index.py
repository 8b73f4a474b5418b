"""Build, refresh and query a persisted search index of the vector store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.vectors import is_valid_nonzero_vector
from hoopmart.operators.vector_index import VectorIndex
from hoopmart.plans.retrieval import DEFAULT_TOP_K
from hoopmart.plans.vector_store import get_latest_vectors, get_latest_valid_updates
from hoopmart.schemas import ENTITY_KEY, VECTOR_SIZE
from hoopmart.session import materialize_as_table


def build_index(
    store_df: DataFrame, path: str, top_k: int = DEFAULT_TOP_K, size: int = VECTOR_SIZE
) -> None:
    """Index each entity's latest valid nonzero vector, for searches of about ``top_k`` results."""
    VectorIndex.build(get_latest_vectors(store_df, size), path, top_k)


def refresh_index(
    updates_df: DataFrame, path: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Apply each entity's latest valid update to the index at ``path``.

    These are the same records that the store would accept. A zero vector is valid in the store but
    has no direction, so its entity is excluded from the index. Returns each of these entities with
    its ``outcome``: ``inserted``, ``updated``, ``removed``, or ``ignored`` if already excluded.
    """
    indexed_df = VectorIndex(updates_df.sparkSession, path).entities.selectExpr(
        *ENTITY_KEY, "true as held"
    )
    embedding_expr = f"if({is_valid_nonzero_vector('embedding', size)}, embedding, null) as embedding"
    changes_df = get_latest_valid_updates(updates_df, size).selectExpr(
        *ENTITY_KEY, embedding_expr
    )
    changes_df = materialize_as_table(changes_df)
    VectorIndex.refresh(changes_df, path)
    return changes_df.join(indexed_df, list(ENTITY_KEY), "left").selectExpr(
        *ENTITY_KEY,
        "if(embedding is null, if(held, 'removed', 'ignored'), if(held, 'updated', 'inserted'))"
        " as outcome",
    )


def search_index(
    questions_df: DataFrame,
    path: str,
    top_k: int = DEFAULT_TOP_K,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the approximate top-k entities for each question with a valid nonzero embedding."""
    valid_df = questions_df.filter(is_valid_nonzero_vector("embedding", size))
    hits_df = VectorIndex(questions_df.sparkSession, path).search(
        valid_df, ["question_id"], top_k
    )
    return hits_df.withColumnsRenamed(
        {"hit_type": "entity_type", "hit_id": "entity_id"}
    )
