"""Queries for team results, form, ratings and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopmart.plans import forecasts, ratings, teams
from hoopmart.queries.common import CURRENT_SEASON_START, stage_team_input
from hoopmart.schemas import RAW_TEAMS, ROLLING_FORM_MART
from hoopmart.sources.inputs import read_input
from hoopmart.sources.tables import create_scratch_table


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complete game, with the home and away results."""
    return teams.game_results(stage_team_input(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss record and average margin against each opponent."""
    return teams.head_to_head(stage_team_input(spark, data_dir))


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pace and points per 100 possessions, by team and season."""
    return teams.team_efficiency(stage_team_input(spark, data_dir))


def rolling_team_form(
    spark: SparkSession, data_dir: str, games: int = teams.FORM_GAMES
) -> DataFrame:
    """Write and return each team's form after every game, over a rolling window of ``games``."""
    form_df = teams.rolling_team_form(stage_team_input(spark, data_dir), games)
    return create_scratch_table(spark, ROLLING_FORM_MART).replace(form_df).read()


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest and current streaks, by team and season."""
    return teams.win_streaks(stage_team_input(spark, data_dir))


def standings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss record and rank as of the end of each game day."""
    return teams.standings_by_date(stage_team_input(spark, data_dir))


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results by season and home state, with subtotals and a grand total."""
    return teams.state_rollup(
        stage_team_input(spark, data_dir), read_input(spark, data_dir, RAW_TEAMS)
    )


def adjusted_net_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's margin per season, adjusted for strength of schedule."""
    return ratings.adjusted_net_rating(game_results(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final and peak Elo rating per season."""
    return ratings.elo_ratings(game_results(spark, data_dir))


def win_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CURRENT_SEASON_START
) -> DataFrame:
    """Predict home win probability for games on or after ``cutoff``, training on earlier games."""
    return forecasts.predict_wins(game_results(spark, data_dir), cutoff)
