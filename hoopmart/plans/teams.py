"""Team results, form and efficiency metrics, computed from the staged team logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.measures import (
    GAMES,
    LOSSES,
    MEAN_PLACES,
    RATE_PLACES,
    WIN_PCT,
    WINS,
    possessions_in_hundredths,
    decimal_mean,
    mean,
    rate,
    rounded_ratio,
    total,
)
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.keys import aggregate, top_n_per_key, summarize, union_all
from hoopmart.operators.ranking import with_ranks
from hoopmart.operators.sequences import OrderedGroups
from hoopmart.session import materialize

FORM_GAMES = 10
GAME_ORDER = ("game_date", "game_id")
TEAM_SEASON_KEY = ("team_id", "season")
SCHEDULED_CONDITION = "season is not null and game_date is not null"


def game_results(team_logs: DataFrame) -> DataFrame:
    """Pivot team logs to one row per game, keeping games with exactly one home and one away row."""

    def pivot_column(side: str, column: str) -> str:
        return f"max(if(home_away = '{side}', {column}, null))"

    games = aggregate(
        team_logs,
        ["game_id"],
        lines="count(1)",
        home_lines="count_if(home_away = 'home')",
        season=pivot_column("home", "season"),
        game_date=pivot_column("home", "game_date"),
        home_team_id=pivot_column("home", "team_id"),
        away_team_id=pivot_column("away", "team_id"),
        home_points=pivot_column("home", "points"),
        away_points=pivot_column("away", "points"),
        margin=f"{pivot_column('home', 'points')} - {pivot_column('away', 'points')}",
        home_won=pivot_column("home", "is_win"),
    )
    return games.filter("lines = 2 and home_lines = 1").drop("lines", "home_lines")


def with_opponent(team_logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach the other team's row as an ``opponent`` struct, keeping games with exactly two rows.

    Rows are paired by aggregation because a self-join would fan out on a corrupt game id.
    """
    row_struct = f"struct(team_id, {', '.join(columns)})"
    games = aggregate(
        team_logs,
        ["game_id"],
        lines="count(1)",
        a=f"min({row_struct})",
        b=f"max({row_struct})",
    )
    pairs_expr = (
        "array(struct(a as own, b as opponent), struct(b as own, a as opponent))"
    )
    return (
        games.filter("lines = 2")
        .selectExpr(f"inline({pairs_expr})")
        .select("own.*", "opponent")
    )


def head_to_head(team_logs: DataFrame) -> DataFrame:
    """Compute each team's record against each opponent across all seasons."""
    matchups = with_opponent(team_logs, ["is_win", "points", "game_date"]).selectExpr(
        "*", "opponent.team_id as opponent_id", "points - opponent.points as margin"
    )
    measures = {
        "games": GAMES,
        "wins": WINS,
        "losses": LOSSES,
        "win_pct": WIN_PCT,
        "avg_margin": mean("margin"),
        "last_meeting": total("max(game_date)"),
    }
    return summarize(matchups, ["team_id", "opponent_id"], measures)


def team_efficiency(team_logs: DataFrame) -> DataFrame:
    """Compute pace and points scored and allowed per 100 possessions, by team and season."""
    possessions_df = team_logs.selectExpr(
        "*", f"{possessions_in_hundredths()} - 100 * offensive_rebounds as used"
    )
    games = with_opponent(possessions_df, ["season", "points", "used"]).filter(
        "points + opponent.points is not null and used + opponent.used is not null"
    )
    totals = aggregate(
        games,
        TEAM_SEASON_KEY,
        games="count(1)",
        possessions="sum(used + opponent.used) / 200",
        scored="sum(points)",
        allowed="sum(opponent.points)",
    )
    return totals.selectExpr(
        *TEAM_SEASON_KEY,
        "games",
        "possessions / games as pace",
        "try_divide(100 * scored, possessions) as offensive_rating",
        "try_divide(100 * allowed, possessions) as defensive_rating",
        "try_divide(100 * (scored - allowed), possessions) as net_rating",
    )


def rolling_team_form(team_logs: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Compute each team's rolling record and averages over its last ``games`` within a season."""
    stat_columns = ["is_win", "points", "rebounds", "assists", "plus_minus"]
    measures = {
        "games": GAMES,
        "wins": WINS,
        "losses": LOSSES,
        "win_pct": WIN_PCT,
        "avg_points": mean("points"),
        "avg_rebounds": mean("rebounds"),
        "avg_assists": mean("assists"),
        "avg_plus_minus": decimal_mean("plus_minus", few_rows=True),
    }
    team_games = team_logs.filter(SCHEDULED_CONDITION).select(
        "team_id", "game_id", "season", "game_date", *stat_columns
    )
    return (
        OrderedGroups(team_games, TEAM_SEASON_KEY, GAME_ORDER)
        .trailing(games, measures)
        .drop(*stat_columns)
    )


def current_team_form(team_logs: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Compute each team's record and averages over its last ``games`` of each season."""
    latest_first = "game_date desc, game_id desc"
    recent_games = top_n_per_key(
        team_logs.filter(SCHEDULED_CONDITION), TEAM_SEASON_KEY, latest_first, games
    )
    measures = {
        "games": GAMES,
        "wins": WINS,
        "last_game_id": total("max(struct(game_date, game_id)).game_id"),
        "last_game_date": total("max(game_date)"),
        "avg_points": mean("points"),
        "avg_plus_minus": decimal_mean("plus_minus", few_rows=True),
    }
    return summarize(recent_games, TEAM_SEASON_KEY, measures)


def win_streaks(team_logs: DataFrame) -> DataFrame:
    """Compute each team season's longest streaks and its current streak (negative for losses)."""
    team_games = team_logs.filter(SCHEDULED_CONDITION).select(
        *TEAM_SEASON_KEY, *GAME_ORDER, "is_win"
    )
    numbered_df = OrderedGroups(team_games, TEAM_SEASON_KEY, GAME_ORDER).runs(
        "is_win", "streak_no"
    )
    streaks = aggregate(
        numbered_df, [*TEAM_SEASON_KEY, "streak_no", "is_win"], length="count(1)"
    )
    return aggregate(
        streaks,
        TEAM_SEASON_KEY,
        games="sum(length)",
        longest_win_streak="max(if(is_win, length, 0))",
        longest_loss_streak="max(if(is_win, 0, length))",
        current_streak="max_by(if(is_win, length, -length), streak_no)",
    )


def standings_by_date(team_logs: DataFrame) -> DataFrame:
    """Compute the standings after every game day of each season.

    Games are pre-aggregated per team and day, so the number of days in a season bounds every window
    partition and array. Each cumulative record is then forward-filled until the team's next game.
    """
    team_games = team_logs.filter(SCHEDULED_CONDITION)
    daily_totals = aggregate(
        team_games,
        [*TEAM_SEASON_KEY, "game_date"],
        games="count(1)",
        won="count_if(is_win)",
    )
    window = "over (partition by team_id, season order by game_date)"
    running_totals = materialize(
        daily_totals.selectExpr(
            *TEAM_SEASON_KEY,
            "game_date",
            f"lead(game_date) {window} as next_date",
            f"sum(games) {window} as games_played",
            f"sum(won) {window} as wins",
        )
    )
    calendars = aggregate(
        running_totals, ["season"], days="sort_array(collect_set(game_date))"
    )
    start_index = "int(array_position(days, game_date))"
    end_index = "coalesce(int(array_position(days, next_date)), size(days) + 1)"
    standings = lookup_join(running_totals, calendars, ["season"]).selectExpr(
        "season",
        f"explode(slice(days, {start_index}, {end_index} - {start_index})) as as_of",
        "team_id",
        "games_played",
        "wins",
        "games_played - wins as losses",
        f"{rounded_ratio('wins', 'games_played', RATE_PLACES)} as win_pct",
    )
    return with_ranks(standings, {"win_pct_rank": "win_pct"}, ["season", "as_of"])


def state_rollup(team_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up team results by season and state, by season, and overall, labelled by ``grain``."""
    season_totals = aggregate(
        team_logs,
        TEAM_SEASON_KEY,
        lines="count(1)",
        won="count_if(is_win)",
        scored="sum(points)",
        scored_lines="count(points)",
    )
    team_states = teams.selectExpr("id as team_id", "state")
    enriched_df = materialize(season_totals.join(team_states, "team_id", "left"))
    measures = {
        "teams": total("count(distinct team_id)"),
        "team_games": total("coalesce(sum(lines), 0)"),
        "wins": total("coalesce(sum(won), 0)"),
        "win_pct": rate("sum(won)", "sum(lines)"),
        "avg_points": rate("sum(scored)", "sum(scored_lines)", MEAN_PLACES),
    }

    def roll_up(grain: str, *group_columns: str) -> DataFrame:
        return summarize(enriched_df, group_columns, measures).selectExpr(
            f"'{grain}' as grain", "*"
        )

    rollups = [
        roll_up("state", "season", "state"),
        roll_up("season", "season"),
        roll_up("all"),
    ]
    return union_all(rollups, fill_missing=True)
