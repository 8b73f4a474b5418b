"""Data quality reports for the raw logs, staging models and vector store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hoopmart.jobs.transform import DataTestsFailed, run_data_tests
from hoopmart.operators.keys import union_all
from hoopmart.plans import quality
from hoopmart.plans.staging import STAGING_MODELS
from hoopmart.queries.common import player_logs, read_inputs, stage_input
from hoopmart.schemas import RAW_PLAYER_LOGS, RAW_TABLES, RAW_TEAM_LOGS, VECTOR_STORE
from hoopmart.sources.inputs import read_input

_RAW_LOG_SPECS = (RAW_TEAM_LOGS, RAW_PLAYER_LOGS)


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per staging column. Failed not-null tests are logged and reported, not raised."""
    try:
        return run_data_tests(
            {model: stage_input(spark, data_dir, model) for model in STAGING_MODELS}
        )
    except DataTestsFailed as exc:
        logging.getLogger(__name__).error("Data tests failed: %s", exc)
        return exc.report


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, width and vector size constraint on the stored tables."""
    specs = (*RAW_TABLES, VECTOR_STORE)
    return union_all(
        map(quality.rule_violations, read_inputs(spark, data_dir, *specs), specs)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of the declared keys in the raw logs and the vector store."""
    tables = {
        spec: read_input(spark, data_dir, spec)
        for spec in (*_RAW_LOG_SPECS, VECTOR_STORE)
    }
    return quality.find_duplicate_keys(tables)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report game logs that reference a missing team or team game log."""
    return quality.find_orphan_rows(*read_inputs(spark, data_dir, *RAW_TABLES))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per nightly load, including late arrivals incremental staging skips."""
    return quality.audit_loads(*read_inputs(spark, data_dir, *_RAW_LOG_SPECS))


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change that a later load made to a player's stats."""
    return quality.find_stat_corrections(read_input(spark, data_dir, RAW_PLAYER_LOGS))


def box_score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game logs whose stats are internally inconsistent."""
    return quality.find_inconsistent_rows(
        *read_inputs(spark, data_dir, *_RAW_LOG_SPECS)
    )


def fantasy_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player game logs whose fantasy points do not match their box score."""
    return quality.find_fantasy_score_mismatches(player_logs(spark, data_dir))


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile summed player stats against the team totals for each game."""
    return quality.reconcile_box_scores(*read_inputs(spark, data_dir, *_RAW_LOG_SPECS))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams and players with multiple names, and report the most frequent name for each."""
    return quality.find_name_conflicts(*read_inputs(spark, data_dir, *_RAW_LOG_SPECS))


def embedding_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entity's embedding as fresh, stale, missing or orphaned against the logs."""
    return quality.check_embedding_freshness(
        *read_inputs(spark, data_dir, *_RAW_LOG_SPECS, VECTOR_STORE)
    )
