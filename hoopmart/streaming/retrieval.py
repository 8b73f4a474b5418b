"""Streaming jobs that embed summaries and answer questions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.jobs.answer import answer_questions
from hoopmart.jobs.embed import embed_with_cache
from hoopmart.models.chat import ChatModel
from hoopmart.models.embedding import EmbeddingModel
from hoopmart.plans.vector_store import get_latest_records
from hoopmart.schemas import ENTITY_KEY, VECTOR_SIZE
from hoopmart.session import materialize
from hoopmart.sources.tables import StoredTable
from hoopmart.streaming.arrivals import FileStreamSource

ANSWER_LOG_COLUMNS = (
    "question_id",
    "asked_at",
    "hit_count",
    "best_type",
    "best_id",
    "prompt",
    "answer",
)


def stream_embeddings(
    source: FileStreamSource,
    vectors: StoredTable,
    cache: StoredTable,
    model: EmbeddingModel,
) -> None:
    """Upsert the embedding of each entity's latest named record, skipping superseded records."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        latest_df = get_latest_records(batch_df.filter("entity_name is not null"))
        if vectors.exists():
            stored_df = vectors.read().selectExpr(*ENTITY_KEY, "record_id as stored_id")
            joined_df = latest_df.join(stored_df, list(ENTITY_KEY), "left")
            latest_df = joined_df.filter(
                "stored_id is null or stored_id < record_id"
            ).drop("stored_id")
        vectors.upsert(embed_with_cache(materialize(latest_df), cache, model))

    source.drain(process_batch)


def stream_answers(
    source: FileStreamSource,
    store_df: DataFrame,
    answer_log: StoredTable,
    chat_model: ChatModel,
    size: int = VECTOR_SIZE,
) -> None:
    """Answer and log each question once. Questions already logged are not sent to the model."""

    def process_batch(questions_df: DataFrame, _: str) -> None:
        if answer_log.exists():
            questions_df = questions_df.join(
                answer_log.read(), "question_id", "left_anti"
            )
        questions_df = materialize(questions_df.dropDuplicates(["question_id"]))
        answers_df = answer_questions(
            questions_df, store_df, chat_model, size=size
        ).answers
        asked_at_df = questions_df.select("question_id", "asked_at")
        answer_log.append(
            asked_at_df.join(answers_df, "question_id").select(*ANSWER_LOG_COLUMNS)
        )

    source.drain(process_batch)
