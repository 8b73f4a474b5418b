"""Incremental updates to staging and its downstream tables from a stream of raw game logs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from hoopmart.operators.joins import lookup_join, measure_size_bytes
from hoopmart.plans.marts import TEAM_SEASONS, mart_figures, rank_mart
from hoopmart.plans.quality import weekly_load_figures
from hoopmart.plans.staging import TEAM_LOGS, StagingModel, stage_logs
from hoopmart.plans.teams import (
    FORM_GAMES,
    TEAM_SEASON_KEY,
    current_team_form,
    game_results,
)
from hoopmart.session import materialize
from hoopmart.sources.tables import BeforePublishHook, StoredTable
from hoopmart.streaming.arrivals import FileStreamSource

Transformation = Callable[[DataFrame], DataFrame]


def stream_staging(
    source: FileStreamSource, staging: StoredTable, model: StagingModel
) -> None:
    """Upsert incoming game logs, however late, without overwriting records from a later load."""
    source.drain(lambda raw_df, _: _upsert_staging(staging, raw_df, model))


def stream_team_mart(
    source: FileStreamSource, staging: StoredTable, mart: StoredTable
) -> None:
    """Incrementally update team staging and the ranked team mart."""
    compute_metrics, add_ranks = (
        partial(step, model=TEAM_SEASONS) for step in (mart_figures, rank_mart)
    )
    _stream_by_team_season(source, staging, mart, compute_metrics, add_ranks)


def stream_team_form(
    source: FileStreamSource,
    staging: StoredTable,
    form: StoredTable,
    games: int = FORM_GAMES,
) -> None:
    """Incrementally update team staging and each team's form over its last ``games`` games."""
    _stream_by_team_season(
        source, staging, form, partial(current_team_form, games=games)
    )


def stream_game_results(
    source: FileStreamSource, staging: StoredTable, results: StoredTable
) -> None:
    """Pair both teams' logs for each game in a batch, updating or deleting earlier results."""

    def process_batch(raw_df: DataFrame, _: str) -> None:
        _upsert_staging(staging, raw_df, TEAM_LOGS)
        game_ids_df = materialize(raw_df.select("game_id").distinct())
        results.upsert(
            game_results(staging.read_matching(game_ids_df)), withdraw=game_ids_df
        )

    _backfill_target(staging, results, game_results)
    source.drain(process_batch)


def stream_weekly_loads(source: FileStreamSource, target: StoredTable) -> None:
    """Publish weekly feed volume and lateness metrics. The state holds one row per week."""
    source.drain_totals(
        weekly_load_figures, lambda weekly_df, _: target.replace(weekly_df)
    )


def _stream_by_team_season(
    source: FileStreamSource,
    staging: StoredTable,
    target: StoredTable,
    compute_metrics: Transformation,
    finalize: Transformation = lambda df: df,
) -> None:
    """Recompute metrics only for the team seasons that a batch's records move into or out of.

    Other teams in those seasons keep their stored metrics, and ``finalize`` receives all of them.
    ``target`` is published before staging. Otherwise, a batch retried after a failure would no
    longer see the season that a corrected record moved out of.
    """

    def refresh_target(
        logs_df: DataFrame, seasons: Collection[str], affected_df: DataFrame
    ) -> None:
        keys_df = materialize(affected_df.select(*TEAM_SEASON_KEY).distinct())
        size_bytes = measure_size_bytes(keys_df)
        metrics_df = compute_metrics(
            lookup_join(logs_df, keys_df, TEAM_SEASON_KEY, "left_semi", size_bytes)
        )
        if target.exists():
            unchanged_df = lookup_join(
                target.read(seasons), keys_df, TEAM_SEASON_KEY, "left_anti", size_bytes
            )
            metrics_df = metrics_df.unionByName(unchanged_df.select(metrics_df.columns))
        target.replace_parts(finalize(metrics_df), seasons)

    _backfill_target(
        staging, target, lambda logs_df: finalize(compute_metrics(logs_df))
    )
    source.drain(
        lambda raw_df, _: _upsert_staging(staging, raw_df, TEAM_LOGS, refresh_target)
    )


def _backfill_target(
    staging: StoredTable, target: StoredTable, transform: Transformation
) -> None:
    """Backfill a new ``target`` from records that other jobs staged before the stream started."""
    if staging.exists() and not target.exists():
        target.replace(transform(staging.read()))


def _upsert_staging(
    staging: StoredTable,
    raw_df: DataFrame,
    model: StagingModel,
    before_publish: BeforePublishHook | None = None,
) -> None:
    staging.upsert(
        stage_logs(raw_df, model), version="loaded_at", before_publish=before_publish
    )
