"""Queries for vector search, embedding analysis and retrieval-augmented question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from hoopmart.functions.vectors import is_valid_nonzero_vector
from hoopmart.jobs import answer, index
from hoopmart.models.configured import (
    get_chat_model,
    get_chat_model_name,
    get_embedding_model,
)
from hoopmart.operators.clustering import assign_clusters
from hoopmart.operators.projection import Projection
from hoopmart.plans import retrieval
from hoopmart.plans.retrieval import DEFAULT_TOP_K
from hoopmart.plans.vector_store import get_latest_unit_vectors, get_latest_vectors
from hoopmart.queries.common import attach_raw_logs, read_inputs
from hoopmart.schemas import (
    ENTITY_KEY,
    QUESTIONS,
    VECTOR_SIZE,
    VECTOR_STORE,
    VECTOR_UPDATES,
)
from hoopmart.session import new_scratch_path
from hoopmart.sources.inputs import read_input
from hoopmart.sources.warehouse import scratch_warehouse


def similarity_scan(
    spark: SparkSession, data_dir: str, question_id: int | None = None
) -> DataFrame:
    """Score every stored row against one question, by default the latest with a valid embedding."""
    questions_df, store_df = read_inputs(spark, data_dir, QUESTIONS, VECTOR_STORE)
    valid_df = questions_df.filter(is_valid_nonzero_vector("embedding", VECTOR_SIZE))
    if question_id is not None:
        valid_df = valid_df.filter(col("question_id") == question_id)
    question = valid_df.orderBy(desc("asked_at"), desc("question_id")).first()
    if question is None:
        scored_df = retrieval.score_store(store_df.filter("false"), [0.0])
        return scored_df.selectExpr("bigint(null) as question_id", "*")
    scored_df = retrieval.score_store(store_df, question.embedding)
    return scored_df.selectExpr(f"{question.question_id}L as question_id", "*")


def cosine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k vector store rows for each question by cosine similarity."""
    return _hits(spark, data_dir).selectExpr(
        "question_id",
        "hit_no",
        "entity_type",
        "entity_id",
        "entity_name",
        "summary",
        "similarity",
    )


def hit_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short two-line preview of each search hit."""
    return retrieval.previews(_hits(spark, data_dir))


def top_k_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k teams and top-k players for each question, deduplicated by entity."""
    return retrieval.search_top_k_by_type(
        *read_inputs(spark, data_dir, QUESTIONS, VECTOR_STORE)
    )


def named_first_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k hits for each question, ranking the teams and players it mentions first."""
    return retrieval.search_mentioned_first(
        *read_inputs(spark, data_dir, QUESTIONS, VECTOR_STORE)
    )


def retrieval_name_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the teams and players mentioned in each question appear in its hits."""
    questions_df, store_df = read_inputs(spark, data_dir, QUESTIONS, VECTOR_STORE)
    return retrieval.compute_mention_recall(
        questions_df, store_df, retrieval.search_top_k(questions_df, store_df)
    )


def approx_top_k(
    spark: SparkSession,
    data_dir: str,
    top_k: int = DEFAULT_TOP_K,
    save_to: str | None = None,
) -> DataFrame:
    """Build and save a vector index, then find each question's approximate nearest neighbors."""
    questions_df, store_df = read_inputs(spark, data_dir, QUESTIONS, VECTOR_STORE)
    index_path = save_to or new_scratch_path(spark, "index")
    index.build_index(store_df, index_path, top_k)
    return index.search_index(questions_df, index_path, top_k)


def refresh_index(
    spark: SparkSession,
    data_dir: str,
    top_k: int = DEFAULT_TOP_K,
    save_to: str | None = None,
) -> DataFrame:
    """Build and save a vector index, upsert the pending updates, and search it for each question.

    A hit's ``outcome`` indicates whether its entity was ``inserted``, ``updated`` or ``kept``.
    """
    specs = QUESTIONS, VECTOR_STORE, VECTOR_UPDATES
    questions_df, store_df, updates_df = read_inputs(spark, data_dir, *specs)
    index_path = save_to or new_scratch_path(spark, "index")
    index.build_index(store_df, index_path, top_k)
    outcomes_df = index.refresh_index(updates_df, index_path)
    hits_df = index.search_index(questions_df, index_path, top_k)
    return hits_df.join(outcomes_df, list(ENTITY_KEY), "left").selectExpr(
        *hits_df.columns, "coalesce(outcome, 'kept') as outcome"
    )


def similar_entities(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each entity's nearest neighbors of the same type, excluding the entity itself."""
    entities_df = get_latest_vectors(read_input(spark, data_dir, VECTOR_STORE))
    return retrieval.find_similar_entities(
        entities_df, new_scratch_path(spark, "index"), top_k
    )


def cluster_vectors(
    spark: SparkSession, data_dir: str, num_clusters: int = 16
) -> DataFrame:
    """Cluster entities by their normalized embeddings."""
    unit_vectors_df = get_latest_unit_vectors(read_input(spark, data_dir, VECTOR_STORE))
    return assign_clusters(unit_vectors_df, "direction", num_clusters).drop("direction")


def reduce_vectors(
    spark: SparkSession,
    data_dir: str,
    num_components: int = 16,
    save_to: str | None = None,
) -> DataFrame:
    """Fit and save the store's principal components, then project each entity onto them."""
    unit_vectors_df = get_latest_unit_vectors(read_input(spark, data_dir, VECTOR_STORE))
    projection = Projection.learn(
        unit_vectors_df, "direction", VECTOR_SIZE, num_components
    )
    projection.save(spark, save_to or new_scratch_path(spark, "projection"))
    return projection.apply(unit_vectors_df, "direction")


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retrieved context, prompt and answer for each question."""
    answers_df = _answer_questions(spark, data_dir)
    return answers_df.select("question_id", "hit_count", "context", "prompt", "answer")


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with its answer, top-ranked entity and chat model name."""
    questions_df = read_input(spark, data_dir, QUESTIONS).select(
        "question_id", "question"
    )
    answers_df = _answer_questions(spark, data_dir).select(
        "question_id", "answer", "best_type", "best_id"
    )
    return questions_df.join(answers_df, "question_id").withColumn(
        "model", lit(get_chat_model_name(spark))
    )


def answer_from_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and vector store from the raw logs, and answer the questions."""
    questions_df = read_input(spark, data_dir, QUESTIONS)
    with scratch_warehouse(spark) as warehouse:
        attach_raw_logs(warehouse, data_dir)
        models = get_embedding_model(spark), get_chat_model(spark)
        return answer.answer_from_box_scores(
            warehouse, questions_df, *models
        ).answers.drop("context")


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.search_top_k(
        *read_inputs(spark, data_dir, QUESTIONS, VECTOR_STORE)
    )


def _answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    questions_df, store_df = read_inputs(spark, data_dir, QUESTIONS, VECTOR_STORE)
    return answer.answer_questions(
        questions_df, store_df, get_chat_model(spark)
    ).answers
