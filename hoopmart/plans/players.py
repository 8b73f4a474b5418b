"""Player season stats, career totals, rolling form and archetypes from the staged game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.game_fields import home_or_away, season_year
from hoopmart.functions.measures import (
    GAMES,
    TRUE_SHOOTING,
    WIN_PCT,
    WINS,
    possessions_in_hundredths,
    decimal_mean,
    mean,
    shooting_rate,
    total,
)
from hoopmart.operators.clustering import assign_clusters, standardize
from hoopmart.operators.keys import aggregate, summarize, union_all
from hoopmart.operators.sequences import OrderedGroups
from hoopmart.plans.marts import PLAYED_CONDITION, MIN_QUALIFYING_GAMES
from hoopmart.plans.teams import FORM_GAMES, GAME_ORDER
from hoopmart.session import materialize

PLAYERS_ON_COURT = 5
PLAYED_WITH_DATE_CONDITION = f"{PLAYED_CONDITION} and game_date is not null"
TEAM_GAME_KEY = ["game_id", "team_id"]

LEADER_CATEGORIES = {
    "ppg": mean("points"),
    "rpg": mean("rebounds"),
    "apg": mean("assists"),
    "spg": mean("steals"),
    "bpg": mean("blocks"),
    "true_shooting_pct": TRUE_SHOOTING,
}
PERCENTILE_STATS = ("minutes", "points", "rebounds", "assists", "fantasy_points")
ARCHETYPE_STATS = ("points", "rebounds", "assists", "steals", "blocks", "fg3a")

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4_000
# HyperLogLog sketches of 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def stats_by_season(player_logs: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Aggregate player stats per season across teams, looking up the season in the team logs."""
    seasons = team_logs.select(*TEAM_GAME_KEY, "season")
    logs = player_logs.filter(PLAYED_CONDITION).join(seasons, TEAM_GAME_KEY, "left")
    measures = {
        "games_played": GAMES,
        "wins": WINS,
        "teams": total("count(distinct team_id)"),
        **LEADER_CATEGORIES,
    }
    return summarize(logs, ["player_id", "season"], measures)


def season_leaders(
    season_stats: DataFrame, top_n: int = 10, min_games: int = MIN_QUALIFYING_GAMES
) -> DataFrame:
    """Return the ``top_n`` qualified players per season and category, including ties."""
    qualified = season_stats.filter(
        f"season is not null and games_played >= {min_games}"
    )
    unpivoted = qualified.unpivot(
        ["season", "player_id", "games_played"],
        list(LEADER_CATEGORIES),
        "category",
        "figure",
    )
    rank_sql = "rank() over (partition by season, category order by figure desc)"
    leaders = (
        unpivoted.filter("figure is not null")
        .selectExpr("*", f"{rank_sql} as standing")
        .filter(f"standing <= {top_n}")
    )
    output_columns = ["season", "category", "player_id", "figure", "games_played"]
    return leaders.selectExpr(*output_columns, "bigint(standing) as leader_rank")


def career_totals(player_logs: DataFrame) -> DataFrame:
    """Return each player's latest name, career totals and attempt-weighted shooting percentages."""
    name_struct = (
        "if(player_name is null, null, struct(game_date, game_id, player_name))"
    )
    measures = {
        "player_name": total(f"max({name_struct}).player_name"),
        "games_played": GAMES,
        "teams": total("count(distinct team_id)"),
        "first_game": total("min(game_date)"),
        "last_game": total("max(game_date)"),
        "points": total("sum(points)"),
        "rebounds": total("sum(rebounds)"),
        "assists": total("sum(assists)"),
        "best_points": total("max(points)"),
        "fg_pct": shooting_rate("fgm", "fga"),
        "fg3_pct": shooting_rate("fg3m", "fg3a"),
        "ft_pct": shooting_rate("ftm", "fta"),
    }
    return summarize(player_logs.filter(PLAYED_CONDITION), ["player_id"], measures)


def home_away_splits(player_logs: DataFrame) -> DataFrame:
    """Return each player's record, scoring and true shooting, split by home and away games."""
    logs = player_logs.filter(PLAYED_CONDITION).selectExpr(
        "*", f"{home_or_away('matchup')} as home_away"
    )
    measures = {
        "games_played": GAMES,
        "wins": WINS,
        "win_pct": WIN_PCT,
        "ppg": mean("points"),
        "avg_plus_minus": decimal_mean("plus_minus"),
        "true_shooting_pct": TRUE_SHOOTING,
    }
    return summarize(logs, ["player_id", "home_away"], measures)


def team_stints(player_logs: DataFrame) -> DataFrame:
    """Group each player's consecutive games with a team into stints. Rejoining starts a new stint."""
    logs = player_logs.filter("team_id is not null and game_date is not null").select(
        "player_id", *GAME_ORDER, "team_id", "minutes"
    )
    logs_with_stint = OrderedGroups(logs, ["player_id"], GAME_ORDER).runs(
        "team_id", "stint_no"
    )
    stints = materialize(
        aggregate(
            logs_with_stint,
            ["player_id", "stint_no", "team_id"],
            first_game="min(game_date)",
            last_game="max(game_date)",
            games_listed="count(1)",
            games_played=f"count_if({PLAYED_CONDITION})",
        )
    )
    next_stints = stints.selectExpr(
        "player_id", "stint_no - 1 as stint_no", "team_id as next_team_id"
    )
    return stints.join(next_stints, ["player_id", "stint_no"], "left")


def rolling_form(player_logs: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Compute rolling averages over a player's last ``games`` games, including the current one."""
    stat_columns = ["minutes", "points", "fantasy_points", "fga", "fta"]
    measures = {
        "games": GAMES,
        "avg_minutes": decimal_mean("minutes", few_rows=True),
        "ppg": mean("points"),
        "avg_fantasy_pts": decimal_mean("fantasy_points", few_rows=True),
        "true_shooting_pct": TRUE_SHOOTING,
    }
    logs = player_logs.filter(PLAYED_WITH_DATE_CONDITION)
    logs = logs.select("player_id", "game_id", "game_date", *stat_columns)
    return (
        OrderedGroups(logs, ["player_id"], GAME_ORDER)
        .trailing(games, measures)
        .drop(*stat_columns)
    )


def usage_rate(player_logs: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Compute each player's share of the team's possession actions while on court."""

    def select_usage_inputs(
        logs: DataFrame, prefix: str, extra_column: str
    ) -> DataFrame:
        return logs.filter(
            f"{PLAYED_CONDITION} and {possessions_in_hundredths()} is not null"
        ).selectExpr(
            *TEAM_GAME_KEY,
            extra_column,
            f"{possessions_in_hundredths()} as {prefix}_used",
            f"minutes as {prefix}_time",
        )

    team_usage = select_usage_inputs(team_logs, "team", "season")
    joined = select_usage_inputs(player_logs, "player", "player_id").join(
        team_usage, TEAM_GAME_KEY
    )
    totals = aggregate(
        joined,
        ["player_id", "team_id", "season"],
        games="count(1)",
        player_actions="sum(player_used) / 100",
        team_actions="sum(team_used) / 100",
        player_minutes="sum(player_time)",
        team_minutes="sum(team_time)",
    )
    numerator_sql = f"player_actions * team_minutes / {PLAYERS_ON_COURT}"
    usage_rate_sql = f"try_divide({numerator_sql}, team_actions * player_minutes)"
    return totals.selectExpr("*", f"{usage_rate_sql} as usage_rate")


def stat_percentiles(player_logs: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of single-game stats per season."""
    percentile_structs = ", ".join(
        f"struct('{stat}' as stat, count({stat}) as value_count, percentile_approx("
        f"double({stat}), array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY}) as estimates)"
        for stat in PERCENTILE_STATS
    )
    season_percentiles = aggregate(
        _with_season_year(player_logs),
        ["season_year"],
        stats=f"array({percentile_structs})",
    )
    return (
        season_percentiles.selectExpr("season_year", "inline(stats)")
        .filter("value_count > 0")
        .selectExpr(
            "*", "estimates[0] as p50", "estimates[1] as p90", "estimates[2] as p99"
        )
        .drop("estimates")
    )


def distinct_player_counts(player_logs: DataFrame) -> DataFrame:
    """Estimate distinct players per month, per season and overall from monthly HLL sketches."""
    logs = _with_season_year(player_logs).selectExpr(
        "*", "trunc(game_date, 'MM') as month_start"
    )
    monthly_sketches = materialize(
        aggregate(
            logs,
            ["season_year", "month_start"],
            lines="count(1)",
            sketch=f"hll_sketch_agg(player_id, {SKETCH_BITS})",
        )
    )

    def roll_up(grain: str, *key: str) -> DataFrame:
        merged = aggregate(
            monthly_sketches,
            key,
            appearances="coalesce(sum(lines), 0)",
            players="hll_sketch_estimate(hll_union_agg(sketch, true))",
        )
        return merged.selectExpr(f"'{grain}' as grain", "*")

    rollups = [
        roll_up("month", "season_year", "month_start"),
        roll_up("season", "season_year"),
        roll_up("all"),
    ]
    return union_all(rollups, fill_missing=True)


def cluster_archetypes(
    player_logs: DataFrame, num_clusters: int = 6, min_games: int = MIN_QUALIFYING_GAMES
) -> DataFrame:
    """Cluster players by their standardized per-minute stats."""
    logs = player_logs.filter(PLAYED_CONDITION).dropna(subset=ARCHETYPE_STATS)
    per_minute_rates = {
        f"{stat}_rate": f"sum({stat}) / sum(minutes)" for stat in ARCHETYPE_STATS
    }
    players = aggregate(logs, ["player_id"], games="count(1)", **per_minute_rates)
    profiles = standardize(
        players.filter(f"games >= {min_games}"), list(per_minute_rates), "profile"
    )
    clustered = assign_clusters(profiles, "profile", num_clusters)
    return clustered.selectExpr(
        "player_id", "games", "cluster_id as archetype", "distance"
    )


def _with_season_year(player_logs: DataFrame) -> DataFrame:
    logs = player_logs.filter(PLAYED_WITH_DATE_CONDITION)
    return logs.selectExpr("*", f"bigint({season_year('game_date')}) as season_year")
