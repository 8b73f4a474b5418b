"""Answer a DataFrame of questions using context retrieved from the vector store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopmart.jobs.embed import refresh_embeddings, validate_store_model
from hoopmart.jobs.transform import run_models
from hoopmart.models.chat import ChatModel, with_answers
from hoopmart.models.embedding import EmbeddingModel, embed_column
from hoopmart.plans.retrieval import (
    DEFAULT_TOP_K,
    search_top_k,
    previews,
    build_prompts,
)
from hoopmart.schemas import VECTOR_SIZE, VECTOR_STORE
from hoopmart.session import materialize
from hoopmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AnswerResult:
    """The ``answers``, one row per question, and the retrieved ``hits`` they are based on."""

    answers: DataFrame
    hits: DataFrame

    @property
    def previews(self) -> DataFrame:
        return previews(self.hits)


def answer_questions(
    questions_df: DataFrame,
    store_df: DataFrame,
    chat_model: ChatModel,
    top_k: int = DEFAULT_TOP_K,
    size: int = VECTOR_SIZE,
) -> AnswerResult:
    """Retrieve the top-k hits for questions with an ``embedding``, then prompt the chat model."""
    hits_df = materialize(search_top_k(questions_df, store_df, top_k, size))
    return AnswerResult(
        with_answers(build_prompts(questions_df, hits_df), chat_model), hits_df
    )


def embed_and_answer(
    warehouse: Warehouse,
    questions_df: DataFrame,
    model: EmbeddingModel,
    chat_model: ChatModel,
    top_k: int = DEFAULT_TOP_K,
) -> AnswerResult:
    """Embed and answer each question. ``model`` must match the store's embedding model."""
    validate_store_model(warehouse.table(VECTOR_STORE), model)
    embedded_df = materialize(embed_column(questions_df, "question", model))
    store_df = warehouse.read(VECTOR_STORE)
    return answer_questions(embedded_df, store_df, chat_model, top_k, model.size)


def answer_from_box_scores(
    warehouse: Warehouse,
    questions_df: DataFrame,
    model: EmbeddingModel,
    chat_model: ChatModel,
) -> AnswerResult:
    """Refresh staging, marts and embeddings from the raw tables, then answer the questions."""
    run_models(warehouse)
    refresh_embeddings(warehouse, model)
    return embed_and_answer(warehouse, questions_df, model, chat_model)
