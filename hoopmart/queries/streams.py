"""Queries that run each streaming job over an input table replayed in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart import schemas
from hoopmart.models.configured import get_chat_model, get_embedding_model
from hoopmart.plans.staging import PLAYER_LOGS
from hoopmart.queries.common import working_copy
from hoopmart.sources.inputs import input_path, read_input
from hoopmart.sources.tables import create_scratch_table
from hoopmart.sources.warehouse import scratch_warehouse
from hoopmart.streaming import feed, game_logs, retrieval
from hoopmart.streaming.arrivals import FileStreamSource, replay_table


def stream_player_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw player logs and return the player staging table."""
    staging = create_scratch_table(spark, PLAYER_LOGS.table)
    game_logs.stream_staging(
        _replay_input(spark, data_dir, PLAYER_LOGS.raw), staging, PLAYER_LOGS
    )
    return staging.read().select(*PLAYER_LOGS.columns)


def stream_team_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw team logs and return the team mart."""
    mart = create_scratch_table(spark, schemas.TEAM_MART)
    source = _replay_input(spark, data_dir, schemas.RAW_TEAM_LOGS)
    game_logs.stream_team_mart(
        source, create_scratch_table(spark, schemas.TEAM_STAGING), mart
    )
    return mart.read()


def stream_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw team logs and return the paired game results."""
    results_mart = create_scratch_table(spark, schemas.GAME_RESULTS_MART)
    source = _replay_input(spark, data_dir, schemas.RAW_TEAM_LOGS)
    game_logs.stream_game_results(
        source, create_scratch_table(spark, schemas.TEAM_STAGING), results_mart
    )
    return results_mart.read()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw team logs and return each team's form over its last ten games per season."""
    form_mart = create_scratch_table(spark, schemas.CURRENT_FORM_MART)
    source = _replay_input(spark, data_dir, schemas.RAW_TEAM_LOGS)
    game_logs.stream_team_form(
        source, create_scratch_table(spark, schemas.TEAM_STAGING), form_mart
    )
    return form_mart.read()


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw player logs and return weekly volume and late-arrival metrics."""
    weekly_loads_mart = create_scratch_table(spark, schemas.WEEKLY_LOADS_MART)
    game_logs.stream_weekly_loads(
        _replay_input(spark, data_dir, schemas.RAW_PLAYER_LOGS), weekly_loads_mart
    )
    return weekly_loads_mart.read()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed responses into a new warehouse and return its feed ledger."""
    with scratch_warehouse(spark) as warehouse:
        feed.stream_feed(
            _replay_input(spark, data_dir, schemas.FEED_RESPONSES), warehouse
        )
        return warehouse.read(schemas.FEED_LEDGER)


def stream_embed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all queued records and return the latest embedding for each entity."""
    vectors_table = create_scratch_table(spark, schemas.STREAMED_VECTORS)
    cache = working_copy(spark, data_dir, schemas.VECTOR_CACHE)
    source = _replay_input(spark, data_dir, schemas.PENDING_SUMMARIES)
    retrieval.stream_embeddings(
        source, vectors_table, cache, get_embedding_model(spark)
    )
    output_columns = [
        *schemas.ENTITY_KEY,
        "entity_name",
        "summary",
        "record_id",
        "embedding",
    ]
    return vectors_table.read().select(output_columns)


def stream_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all questions and return the answer log."""
    answer_log = create_scratch_table(spark, schemas.ANSWER_LOG)
    store_df = read_input(spark, data_dir, schemas.VECTOR_STORE)
    source = _replay_input(spark, data_dir, schemas.QUESTIONS)
    retrieval.stream_answers(source, store_df, answer_log, get_chat_model(spark))
    return answer_log.read()


def _replay_input(
    spark: SparkSession, data_dir: str, spec: schemas.TableSpec
) -> FileStreamSource:
    return replay_table(spark, spec, input_path(data_dir, spec))
