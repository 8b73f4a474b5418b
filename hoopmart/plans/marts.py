"""Team and player marts: win-loss records, per-game averages, shooting percentages and ranks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopmart.functions.measures import (
    POSSESSIONS_PER_GAME,
    GAMES,
    LOSSES,
    RATE_PLACES,
    TRUE_SHOOTING,
    WIN_PCT,
    WINS,
    Measure,
    decimal_mean,
    mean,
    win_rate,
)
from hoopmart.operators.keys import aggregate, summarize
from hoopmart.operators.ranking import with_unique_rank, with_ranks
from hoopmart.plans.staging import PLAYER_LOGS, TEAM_LOGS, StagingModel
from hoopmart.schemas import PLAYER_MART, TEAM_MART, TableSpec
from hoopmart.session import materialize

# Zero or null minutes mean that a listed player did not play.
PLAYED_CONDITION = "minutes > 0"
MIN_QUALIFYING_GAMES = 10


@dataclass(frozen=True, eq=False)
class MartModel:
    """Mart definition: ``measures`` over staged rows matching ``condition``, grouped by ``table.key``.

    ``ranks`` maps each rank column to the rounded measure it orders by. Rows with fewer than
    ``min_games`` games still count in the ranking, but their own ranks are null. Use
    ``dataclasses.replace`` to derive a variant of a model.
    """

    staging: StagingModel
    table: TableSpec
    measures: Mapping[str, Measure]
    ranks: Mapping[str, str]
    condition: str = "true"
    ranked_within: tuple[str, ...] = ()
    min_games: int = 0
    nulls_first: bool = False

    @property
    def figure_columns(self) -> list[str]:
        return [*self.table.key, *self.measures]

    @property
    def shown_ranks(self) -> list[str]:
        return [
            f"if(games_played >= {self.min_games}, {rank}, null) as {rank}"
            for rank in self.ranks
        ]


# Shooting percentages are means of per-game rates, so every game has equal weight.
TEAM_SEASONS = MartModel(
    TEAM_LOGS,
    TEAM_MART,
    measures={
        "games_played": GAMES,
        "wins": WINS,
        "losses": LOSSES,
        "win_pct": WIN_PCT,
        "avg_points": mean("points"),
        "avg_fg_pct": decimal_mean("fg_pct", RATE_PLACES),
        "avg_fg3_pct": decimal_mean("fg3_pct", RATE_PLACES),
        "avg_ft_pct": decimal_mean("ft_pct", RATE_PLACES),
        "avg_rebounds": mean("rebounds"),
        "avg_offensive_rebounds": mean("offensive_rebounds"),
        "avg_defensive_rebounds": mean("defensive_rebounds"),
        "avg_assists": mean("assists"),
        "avg_steals": mean("steals"),
        "avg_blocks": mean("blocks"),
        "avg_turnovers": mean("turnovers"),
        "avg_plus_minus": decimal_mean("plus_minus"),
        "home_win_pct": win_rate("home_away = 'home'"),
        "away_win_pct": win_rate("home_away = 'away'"),
    },
    ranks={
        "win_pct_rank": "win_pct",
        "scoring_rank": "avg_points",
        "net_rating_rank": "avg_plus_minus",
    },
    ranked_within=("season",),
)

# Player logs have no season column, so each row covers all of a player's seasons with one team.
PLAYER_SEASONS = MartModel(
    PLAYER_LOGS,
    PLAYER_MART,
    measures={
        "games_played": GAMES,
        "avg_minutes": decimal_mean("minutes"),
        "ppg": mean("points"),
        "rpg": mean("rebounds"),
        "apg": mean("assists"),
        "spg": mean("steals"),
        "bpg": mean("blocks"),
        "topg": mean("turnovers"),
        "avg_plus_minus": decimal_mean("plus_minus"),
        "fg_pct": decimal_mean("fg_pct", RATE_PLACES),
        "fg3_pct": decimal_mean("fg3_pct", RATE_PLACES),
        "ft_pct": decimal_mean("ft_pct", RATE_PLACES),
        "true_shooting_pct": TRUE_SHOOTING,
        "possession_actions_per_game": POSSESSIONS_PER_GAME,
        "wins": WINS,
        "avg_fantasy_pts": decimal_mean("fantasy_points"),
    },
    ranks={"ppg_rank": "ppg", "ts_pct_rank": "true_shooting_pct"},
    condition=PLAYED_CONDITION,
    min_games=MIN_QUALIFYING_GAMES,
)
MART_MODELS = (TEAM_SEASONS, PLAYER_SEASONS)


def mart_figures(staged: DataFrame, model: MartModel) -> DataFrame:
    """Compute the mart's measures, without ranks, in a single aggregation."""
    return summarize(staged.filter(model.condition), model.table.key, model.measures)


def rank_mart(figures: DataFrame, model: MartModel) -> DataFrame:
    """Add the rank columns to the output of :func:`mart_figures`."""
    ranked = with_ranks(
        materialize(figures), model.ranks, model.ranked_within, model.nulls_first
    )
    return ranked.selectExpr(*model.figure_columns, *model.shown_ranks)


def build_mart(staged: DataFrame, model: MartModel) -> DataFrame:
    """Build the complete mart from its staging table."""
    return rank_mart(mart_figures(staged, model), model)


def team_standings(team_mart: DataFrame) -> DataFrame:
    """Return all team seasons with a unique rank (``place``) by descending win percentage."""
    standings = team_mart.select(
        *TEAM_MART.key, "wins", "losses", "win_pct", "win_pct_rank"
    )
    return with_unique_rank(
        standings, "win_pct", ["season", "team_id", "team_abbreviation", "team_name"]
    )


def player_leaderboard(player_mart: DataFrame) -> DataFrame:
    """Return all player mart rows, even unqualified ones, with a unique rank (``place``) by PPG."""
    leaderboard = player_mart.select(
        *PLAYER_MART.key,
        "games_played",
        "ppg",
        "true_shooting_pct",
        "ppg_rank",
        "ts_pct_rank",
    )
    return with_unique_rank(
        leaderboard, "ppg", ["player_id", "team_id", "player_name", "team_abbreviation"]
    )


def player_mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted, deleted and updated rows, ignoring rank-only changes."""
    key = PLAYER_MART.key
    row_struct = (
        f"struct(struct({', '.join(PLAYER_SEASONS.measures)}) as figures, ppg_rank)"
    )
    combined = old.selectExpr(*key, f"{row_struct} as old").unionByName(
        new.selectExpr(*key, f"{row_struct} as new"), allowMissingColumns=True
    )
    pairs = aggregate(
        combined, key, old="any_value(old, true)", new="any_value(new, true)"
    )
    return pairs.filter("not old.figures <=> new.figures").selectExpr(
        *key,
        "case when old is null then 'inserted' when new is null then 'deleted'"
        " else 'updated' end as outcome",
        "old.figures.games_played as old_games_played",
        "new.figures.games_played as new_games_played",
        "old.figures.ppg as old_ppg",
        "new.figures.ppg as new_ppg",
        "old.ppg_rank as old_ppg_rank",
        "new.ppg_rank as new_ppg_rank",
    )
