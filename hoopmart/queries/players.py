"""Queries for player season stats, career totals, rolling form, ratings and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopmart.plans import forecasts, players, ratings
from hoopmart.plans.teams import game_results
from hoopmart.queries.common import CURRENT_SEASON_START, player_logs, stage_team_input


def player_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's stats per season, across all teams they played for."""
    return players.stats_by_season(
        player_logs(spark, data_dir), stage_team_input(spark, data_dir)
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players in five counting stats and true shooting percentage."""
    return players.season_leaders(player_stats_by_season(spark, data_dir))


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's totals across all teams, seasons and name variants."""
    return players.career_totals(player_logs(spark, data_dir))


def player_home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's record and scoring, split by home and away games."""
    return players.home_away_splits(player_logs(spark, data_dir))


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history, with one row per consecutive stint with a team."""
    return players.team_stints(player_logs(spark, data_dir))


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's ten-game rolling stats as of every game."""
    return players.rolling_form(player_logs(spark, data_dir))


def player_usage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of team possessions, by team and season."""
    return players.usage_rate(
        player_logs(spark, data_dir), stage_team_input(spark, data_dir)
    )


def stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of single-game player stats for each season."""
    return players.stat_percentiles(player_logs(spark, data_dir))


def distinct_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of players who played, per month, season and overall."""
    return players.distinct_player_counts(player_logs(spark, data_dir))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six archetypes by playing style."""
    return players.cluster_archetypes(player_logs(spark, data_dir))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's individual effect on the point margin."""
    results_df = game_results(stage_team_input(spark, data_dir))
    return ratings.adjusted_plus_minus(results_df, player_logs(spark, data_dir))


def fantasy_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CURRENT_SEASON_START
) -> DataFrame:
    """Predict fantasy points for each game log on or after ``cutoff``, training on earlier logs."""
    return forecasts.forecast_fantasy_points(player_logs(spark, data_dir), cutoff)
