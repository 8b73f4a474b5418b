"""Forecast game winners and fantasy points from point-in-time features.

Features are built from daily totals per entity, using strictly earlier days only. This prevents
target leakage and limits each window to one row per day, however many games an entity has.
Models are trained on games before a cutoff date and score the games on or after it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hoopmart.functions.game_fields import season_year
from hoopmart.operators.joins import (
    hot_keys,
    lookup_join,
    salted_join,
    measure_size_bytes,
)
from hoopmart.operators.keys import aggregate
from hoopmart.plans.players import PLAYED_WITH_DATE_CONDITION
from hoopmart.plans.ratings import DECIDED_GAME_CONDITION, unpivot_by_team
from hoopmart.session import materialize

RECENT_DAYS_PLAYED = 10
REGULARIZATION = 0.001
# Clipping the log-odds keeps probabilities about 1e-6 away from 0 and 1.
MAX_LOG_ODDS = 14

# Smooth each history with this many average games so that small samples do not dominate.
TEAM_PRIOR_GAMES = 5
PLAYER_PRIOR_GAMES = 1


def build_form_features(
    logs: DataFrame, entity_column: str, stat_column: str
) -> DataFrame:
    """Return the count of prior games and their ``stat_column`` total per entity and game date.

    Both are computed over the ``career``, ``season`` and ``recent`` windows, excluding that date.
    """
    daily_totals = aggregate(
        logs,
        [entity_column, "game_date"],
        games="count(1)",
        total=f"sum({stat_column})",
    )
    windows = {
        "career": (entity_column, "unbounded"),
        "season": (f"{entity_column}, {season_year('game_date')}", "unbounded"),
        "recent": (entity_column, RECENT_DAYS_PLAYED),
    }
    feature_exprs = [
        f"coalesce(sum({column}) over (partition by {partition_by} order by game_date"
        f" rows between {lookback} preceding and 1 preceding), 0) as {window}_{column}"
        for window, (partition_by, lookback) in windows.items()
        for column in ("games", "total")
    ]
    return daily_totals.selectExpr(entity_column, "game_date", *feature_exprs)


def predict_wins(results: DataFrame, cutoff: date) -> DataFrame:
    """Predict the home win probability of decided games from ``cutoff`` on by logistic regression."""
    games = materialize(
        results.filter(DECIDED_GAME_CONDITION).selectExpr("*", "margin > 0 as home_win")
    )
    smoothed_means = _smoothed_means_sql(TEAM_PRIOR_GAMES, average=0)
    form = materialize(build_form_features(unpivot_by_team(games), "team_id", "margin"))
    form_size_bytes = measure_size_bytes(form)
    for side in ("home", "away"):
        aliased_means = [
            f"{mean_sql} as {side}_{window}"
            for window, mean_sql in smoothed_means.items()
        ]
        side_form = form.selectExpr(
            f"team_id as {side}_team_id", "game_date", *aliased_means
        )
        games = lookup_join(
            games, side_form, [f"{side}_team_id", "game_date"], size=form_size_bytes
        )
    games = materialize(games)

    features = [f"home_{window} - away_{window}" for window in smoothed_means]
    train_df = games.filter(f"game_date < date'{cutoff}'")
    wins, losses = train_df.selectExpr(
        "count_if(home_win)", "count_if(not home_win)"
    ).first()
    if wins and losses:
        examples = _to_training_examples(train_df, features, "home_win")
        model = LogisticRegression(regParam=REGULARIZATION).fit(examples)
        log_odds = _linear_model_sql(model.intercept, zip(features, model.coefficients))
    else:
        log_odds = _linear_model_sql(math.log((wins + 1) / (losses + 1)), [])
    clipped_log_odds = f"least(greatest({log_odds}, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS})"
    return games.filter(f"game_date >= date'{cutoff}'").selectExpr(
        "game_id",
        "game_date",
        "home_team_id",
        "away_team_id",
        "home_win",
        f"1 / (1 + exp(-{clipped_log_odds})) as win_probability",
    )


def forecast_fantasy_points(player_logs: DataFrame, cutoff: date) -> DataFrame:
    """Forecast fantasy points per player and game from ``cutoff`` on by linear regression."""
    output_columns = ["game_id", "player_id", "game_date", "fantasy_points"]
    labeled_logs = player_logs.filter(
        f"{PLAYED_WITH_DATE_CONDITION} and fantasy_points is not null"
    )
    logs = materialize(labeled_logs.select(output_columns))
    form = build_form_features(logs, "player_id", "fantasy_points")
    join_key = ["player_id", "game_date"]
    logs = materialize(salted_join(logs, form, join_key, hot_keys(logs, join_key)))

    train_df = logs.filter(f"game_date < date'{cutoff}'")
    average, has_variance = train_df.selectExpr(
        "round(coalesce(avg(fantasy_points), 0), 6)",
        "min(fantasy_points) < max(fantasy_points)",
    ).first()
    smoothed_means = _smoothed_means_sql(PLAYER_PRIOR_GAMES, average)
    forecast_sql = smoothed_means["career"]
    if has_variance:
        features = [*smoothed_means.values(), "1 / (career_games + 1)"]
        examples = _to_training_examples(train_df, features, "fantasy_points")
        model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(examples)
        forecast_sql = _linear_model_sql(
            model.intercept, zip(features, model.coefficients)
        )
    return logs.filter(f"game_date >= date'{cutoff}'").selectExpr(
        *output_columns, f"{forecast_sql} as forecast"
    )


def _smoothed_means_sql(prior_games: int, average: float) -> Mapping[str, str]:
    """Return SQL for each :func:`build_form_features` window's mean, shrunk towards ``average``."""
    return {
        window: f"({window}_total + {float(prior_games * average)!r}D) / ({window}_games + {prior_games})"
        for window in ("career", "season", "recent")
    }


def _to_training_examples(df: DataFrame, features: list[str], label: str) -> DataFrame:
    vector = array_to_vector(expr(f"array({', '.join(features)})"))
    return df.select(vector.alias("features"), col(label).cast("double").alias("label"))


def _linear_model_sql(
    intercept: float, feature_weights: Iterable[tuple[str, float]]
) -> str:
    """Render a fitted linear model as SQL, rounding off digits that depend on summation order."""
    terms = (f"{weight:.6f}D * ({feature})" for feature, weight in feature_weights)
    return f"({' + '.join([f'{intercept:.6f}D', *terms])})"
