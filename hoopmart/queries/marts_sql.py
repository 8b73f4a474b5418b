"""DuckDB SQL for the marts and the reports produced by the jobs that build them."""

from hoopmart.queries.common_sql import (
    GAME_DATE_SQL,
    STAGED_PLAYER_LOGS,
    STAGED_COLUMNS,
    STAGED_TEAM_LOGS,
    mean,
    ratio_sql,
    staged_sql,
    true_shooting_sql,
    win_pct_sql,
    wins_sql,
)
from hoopmart.queries.ingest_sql import RAW_LOGS, deduplicate_feed_sql, season_rows_sql


def team_mart_sql(logs_sql: str) -> str:
    def split_win_pct_sql(home_away: str) -> str:
        return mean(f"case when home_away = '{home_away}' then is_win::int end", 3)

    return f"""
    select *,
        rank() over (partition by season order by win_pct desc nulls last) as win_pct_rank,
        rank() over (partition by season order by avg_points desc nulls last) as scoring_rank,
        rank() over (partition by season order by avg_plus_minus desc nulls last) net_rating_rank
    from (
        select team_id, team_abbreviation, team_name, season, count(*) as games_played,
            {wins_sql()} as wins, count(*) filter (not is_win) as losses, {win_pct_sql()} as win_pct,
            {mean("points")} as avg_points, {mean("fg_pct", 3)} as avg_fg_pct,
            {mean("fg3_pct", 3)} as avg_fg3_pct, {mean("ft_pct", 3)} as avg_ft_pct,
            {mean("rebounds")} as avg_rebounds,
            {mean("offensive_rebounds")} as avg_offensive_rebounds,
            {mean("defensive_rebounds")} as avg_defensive_rebounds,
            {mean("assists")} as avg_assists, {mean("steals")} as avg_steals,
            {mean("blocks")} as avg_blocks, {mean("turnovers")} as avg_turnovers,
            {mean("plus_minus")} as avg_plus_minus,
            {split_win_pct_sql("home")} as home_win_pct, {split_win_pct_sql("away")} as away_win_pct
        from {logs_sql} group by team_id, team_abbreviation, team_name, season)"""


def player_mart_sql(logs_sql: str) -> str:
    actions_per_game = ratio_sql(
        "sum(fga) + 0.44 * sum(fta) + sum(turnovers)", "count(*)", 1
    )
    return f"""
    select *,
        if(games_played < 10, null, rank() over (order by ppg desc nulls last)) as ppg_rank,
        if(games_played < 10, null, rank() over (order by true_shooting_pct desc nulls last))
            as ts_pct_rank
    from (
        select player_id, player_name, team_id, team_abbreviation, count(*) as games_played,
            {mean("minutes")} as avg_minutes, {mean("points")} as ppg, {mean("rebounds")} as rpg,
            {mean("assists")} as apg, {mean("steals")} as spg, {mean("blocks")} as bpg,
            {mean("turnovers")} as topg, {mean("plus_minus")} as avg_plus_minus,
            {mean("fg_pct", 3)} as fg_pct, {mean("fg3_pct", 3)} as fg3_pct,
            {mean("ft_pct", 3)} as ft_pct, {true_shooting_sql()} as true_shooting_pct,
            {actions_per_game} as possession_actions_per_game, {wins_sql()} as wins,
            {mean("fantasy_points")} as avg_fantasy_pts
        from {logs_sql} where minutes > 0
        group by player_id, player_name, team_id, team_abbreviation)"""


TEAM_SEASON_STATS = team_mart_sql(STAGED_TEAM_LOGS)
PLAYER_SEASON_STATS = player_mart_sql(STAGED_PLAYER_LOGS)

TEAM_MART_AS_OF = " union all ".join(
    f"""select timestamp '{time}' as as_of, *
    from ({team_mart_sql(staged_sql("team", f"loaded_at <= '{time}'"))})"""
    for time in ("2025-01-15 09:00:00", "2026-01-15 09:00:00")
)

TEAM_STANDINGS = f"""
    select row_number() over (
            order by win_pct desc, season, team_id, team_abbreviation, team_name) as place,
        team_id, team_abbreviation, team_name, season, wins, losses, win_pct, win_pct_rank
    from ({TEAM_SEASON_STATS})"""

PLAYER_LEADERBOARD = f"""
    select row_number() over (
            order by ppg desc, player_id, team_id, player_name, team_abbreviation) as place,
        player_id, player_name, team_id, team_abbreviation, games_played, ppg, true_shooting_pct,
        ppg_rank, ts_pct_rank
    from ({PLAYER_SEASON_STATS})"""

PLAYER_MART_CHANGES = f"""
    with versions as (
        select false as is_new, *
        from ({player_mart_sql(staged_sql("player", "loaded_at < '2026-01-15'"))})
        union all select true, * from ({PLAYER_SEASON_STATS})),
    unmatched as (
        select * exclude (is_new, ppg_rank, ts_pct_rank),
            max(is_new) as is_new, max(ppg_rank) as ppg_rank
        from versions group by all having count(*) = 1)
    select player_id, player_name, team_id, team_abbreviation,
        case when count(*) = 2 then 'updated' when max(is_new) then 'inserted' else 'deleted' end
            as outcome,
        max(games_played) filter (not is_new) as old_games_played,
        max(games_played) filter (is_new) as new_games_played,
        max(ppg) filter (not is_new) as old_ppg, max(ppg) filter (is_new) as new_ppg,
        max(ppg_rank) filter (not is_new) as old_ppg_rank,
        max(ppg_rank) filter (is_new) as new_ppg_rank
    from unmatched group by all"""

RUN_MODELS = " union all ".join(
    f"""
    select 'stg_{entity}_game_logs' as model, 'staging' as layer, count(*) as row_count,
        count(distinct {entity}_id) as entities, count(*) as games, {wins_sql()} as wins
    from {staged_sql(entity)}
    union all
    select 'mart_{entity}_season_stats', 'marts', count(*), count(distinct {entity}_id),
        coalesce(sum(games_played), 0)::bigint, coalesce(sum(wins), 0)::bigint
    from ({mart_sql})"""
    for entity, mart_sql in {
        "team": TEAM_SEASON_STATS,
        "player": PLAYER_SEASON_STATS,
    }.items()
)


def nightly_staging_sql(entity: str) -> str:
    key_columns = f"game_id, {entity}_id"
    watermark = "(select max(game_date) from stored)"
    new_rows_sql = f"(from {season_rows_sql(RAW_LOGS[entity])} where {watermark} is null or {GAME_DATE_SQL} > {watermark})"
    return f"""(
        with stored as {staged_sql(entity)},
        taken as (select {STAGED_COLUMNS[entity]} from {deduplicate_feed_sql(new_rows_sql, key_columns)})
        select * from taken union all select * from stored anti join taken using ({key_columns}))"""


NIGHTLY_REFRESH = f"""
    select 'team' as mart, team_id as entity_id, team_name as entity_name, team_id,
        team_abbreviation, season, games_played, wins, avg_points as points_per_game,
        avg_plus_minus, win_pct_rank as main_rank
    from ({team_mart_sql(nightly_staging_sql("team"))})
    union all
    select 'player', player_id, player_name, team_id, team_abbreviation, null, games_played, wins,
        ppg, avg_plus_minus, ppg_rank
    from ({player_mart_sql(nightly_staging_sql("player"))})"""
