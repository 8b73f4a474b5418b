"""Test every query that has an exact result against its independent DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopmart.queries import (
    embeddings,
    embeddings_sql,
    ingest,
    ingest_sql,
    marts,
    marts_sql,
    players,
    players_sql,
    quality,
    quality_sql,
    retrieval,
    retrieval_sql,
    staging,
    staging_sql,
    store_runs,
    streams,
    streams_sql,
    teams,
    teams_sql,
)
from tests.compare import assert_same_rows, run_duckdb

REFERENCE_SQL = {
    ingest.extract_teams: ingest_sql.EXTRACT_TEAMS,
    ingest.extract_team_logs: ingest_sql.EXTRACT_TEAM_LOGS,
    ingest.extract_player_logs: ingest_sql.EXTRACT_PLAYER_LOGS,
    ingest.feed_violations: ingest_sql.FEED_VIOLATIONS,
    ingest.feed_schema_drift: ingest_sql.FEED_SCHEMA_DRIFT,
    ingest.load_season: ingest_sql.LOAD_SEASON,
    ingest.backfill_seasons: ingest_sql.BACKFILL_SEASONS,
    ingest.csv_bulk_load: ingest_sql.CSV_BULK_LOAD,
    ingest.csv_reload_player_logs: ingest_sql.CSV_RELOAD_PLAYER_LOGS,
    ingest.csv_export: ingest_sql.CSV_EXPORT,
    staging.stage_team_logs: staging_sql.STAGE_TEAM_LOGS,
    staging.stage_player_logs: staging_sql.STAGE_PLAYER_LOGS,
    staging.incremental_team_staging: staging_sql.INCREMENTAL_TEAM_STAGING,
    staging.incremental_player_staging: staging_sql.INCREMENTAL_PLAYER_STAGING,
    staging.lookback_staging: staging_sql.LOOKBACK_STAGING,
    staging.staging_gaps: staging_sql.STAGING_GAPS,
    staging.merge_corrections: staging_sql.MERGE_CORRECTIONS,
    marts.team_season_stats: marts_sql.TEAM_SEASON_STATS,
    marts.player_season_stats: marts_sql.PLAYER_SEASON_STATS,
    marts.team_standings: marts_sql.TEAM_STANDINGS,
    marts.player_leaderboard: marts_sql.PLAYER_LEADERBOARD,
    marts.player_mart_changes: marts_sql.PLAYER_MART_CHANGES,
    marts.run_models: marts_sql.RUN_MODELS,
    marts.team_mart_as_of: marts_sql.TEAM_MART_AS_OF,
    marts.team_mart_view: marts_sql.TEAM_SEASON_STATS,
    marts.nightly_refresh: marts_sql.NIGHTLY_REFRESH,
    teams.game_results: teams_sql.GAME_RESULTS,
    teams.head_to_head: teams_sql.HEAD_TO_HEAD,
    teams.team_efficiency: teams_sql.TEAM_EFFICIENCY,
    teams.rolling_team_form: teams_sql.ROLLING_TEAM_FORM,
    teams.win_streaks: teams_sql.WIN_STREAKS,
    teams.standings_by_date: teams_sql.STANDINGS_BY_DATE,
    teams.state_rollup: teams_sql.STATE_ROLLUP,
    teams.adjusted_net_rating: teams_sql.ADJUSTED_NET_RATING,
    players.player_stats_by_season: players_sql.PLAYER_STATS_BY_SEASON,
    players.season_leaders: players_sql.SEASON_LEADERS,
    players.player_career_totals: players_sql.PLAYER_CAREER_TOTALS,
    players.player_home_away_splits: players_sql.PLAYER_HOME_AWAY_SPLITS,
    players.player_stints: players_sql.PLAYER_STINTS,
    players.rolling_player_form: players_sql.ROLLING_PLAYER_FORM,
    players.player_usage_rate: players_sql.PLAYER_USAGE_RATE,
    quality.not_null_checks: quality_sql.NOT_NULL_CHECKS,
    quality.schema_contract: quality_sql.SCHEMA_CONTRACT,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEY_REPORT,
    quality.orphan_references: quality_sql.ORPHAN_REFERENCES,
    quality.load_audit: quality_sql.LOAD_AUDIT,
    quality.stat_corrections: quality_sql.STAT_CORRECTIONS,
    quality.box_score_consistency: quality_sql.BOX_SCORE_CONSISTENCY,
    quality.fantasy_score_audit: quality_sql.FANTASY_SCORE_AUDIT,
    quality.box_score_reconciliation: quality_sql.BOX_SCORE_RECONCILIATION,
    quality.label_conflicts: quality_sql.LABEL_CONFLICTS,
    quality.embedding_freshness: quality_sql.EMBEDDING_FRESHNESS,
    embeddings.team_summaries: embeddings_sql.TEAM_SUMMARIES,
    embeddings.player_summaries: embeddings_sql.PLAYER_SUMMARIES,
    embeddings.entity_records: embeddings_sql.ENTITY_RECORDS,
    embeddings.detect_changes: embeddings_sql.DETECT_CHANGES,
    embeddings.attach_cached_vectors: embeddings_sql.ATTACH_CACHED_VECTORS,
    embeddings.refresh_counts: embeddings_sql.REFRESH_COUNTS,
    embeddings.embed_texts: embeddings_sql.EMBED_TEXTS,
    embeddings.embedding_update_violations: embeddings_sql.EMBEDDING_UPDATE_VIOLATIONS,
    embeddings.upsert_embeddings: embeddings_sql.UPSERT_EMBEDDINGS,
    embeddings.prune_embedding_cache: embeddings_sql.PRUNE_EMBEDDING_CACHE,
    embeddings.refresh_embeddings: embeddings_sql.REFRESH_EMBEDDINGS,
    embeddings.resume_embedding_run: embeddings_sql.RESUME_EMBEDDING_RUN,
    embeddings.store_model_check: embeddings_sql.STORE_MODEL_CHECK,
    store_runs.checked_embedding_run: embeddings_sql.CHECKED_EMBEDDING_RUN,
    store_runs.feed_to_vector_store: embeddings_sql.FEED_TO_VECTOR_STORE,
    embeddings.reembed_store: embeddings_sql.REEMBED_STORE,
    retrieval.similarity_scan: retrieval_sql.SIMILARITY_SCAN,
    retrieval.cosine_top_k: retrieval_sql.COSINE_TOP_K,
    retrieval.hit_previews: retrieval_sql.HIT_PREVIEWS,
    retrieval.top_k_by_type: retrieval_sql.TOP_K_BY_TYPE,
    retrieval.named_first_top_k: retrieval_sql.NAMED_FIRST_TOP_K,
    retrieval.retrieval_name_recall: retrieval_sql.RETRIEVAL_NAME_RECALL,
    streams.stream_player_staging: staging_sql.STAGE_PLAYER_LOGS,
    streams.stream_team_mart: marts_sql.TEAM_SEASON_STATS,
    streams.stream_game_results: teams_sql.GAME_RESULTS,
    streams.stream_team_form: streams_sql.CURRENT_TEAM_FORM,
    streams.stream_load_windows: streams_sql.WEEKLY_LOADS,
    streams.stream_embed_summaries: streams_sql.CURRENT_VECTORS,
    streams.stream_feed_ingest: streams_sql.FEED_LEDGER,
    retrieval.answer_questions: retrieval_sql.QUESTION_PROMPTS,
    retrieval.answer_from_box_scores: retrieval_sql.PROMPTS_FROM_BOX_SCORES,
    streams.stream_question_answers: streams_sql.LOGGED_PROMPTS,
}


def compare(spark, data_dir, query) -> None:
    """Assert that a query matches its reference SQL, ignoring the model-generated answer column."""
    assert_same_rows(
        query(spark, str(data_dir)).drop("answer"),
        run_duckdb(data_dir, REFERENCE_SQL[query]),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, since small jobs leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["query"]): pool.submit(
                compare, spark, request.getfixturevalue(case["tables"]), case["query"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(comparisons, tables, query):
    comparisons[tables, query].result()
