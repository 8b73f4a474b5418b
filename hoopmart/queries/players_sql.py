"""DuckDB SQL for player season stats, career totals and rolling form."""

from hoopmart.queries.common_sql import (
    STAGED_PLAYER_LOGS,
    STAGED_TEAM_LOGS,
    mean,
    ratio_sql,
    true_shooting_sql,
    win_pct_sql,
    wins_sql,
)

_PLAYED_LOGS = f"(from {STAGED_PLAYER_LOGS} where minutes > 0)"


def _shooting_pct_sql(made_col: str, attempted_col: str) -> str:
    not_null_filter = f"filter ({made_col} + {attempted_col} is not null)"
    return ratio_sql(
        f"sum({made_col}) {not_null_filter}",
        f"sum({attempted_col}) {not_null_filter}",
        3,
    )


PLAYER_STATS_BY_SEASON = f"""
    select player_id, season, count(*) as games_played, {wins_sql()} as wins,
        count(distinct team_id) as teams, {mean("points")} as ppg, {mean("rebounds")} as rpg,
        {mean("assists")} as apg, {mean("steals")} as spg, {mean("blocks")} as bpg,
        {true_shooting_sql()} as true_shooting_pct
    from {_PLAYED_LOGS}
    left join (select game_id, team_id, season from {STAGED_TEAM_LOGS}) using (game_id, team_id)
    group by player_id, season"""

SEASON_LEADERS = f"""
    select season, category, player_id, figure, games_played,
        rank() over (partition by season, category order by figure desc) as leader_rank
    from ({PLAYER_STATS_BY_SEASON})
    unpivot (figure for category in (ppg, rpg, apg, spg, bpg, true_shooting_pct))
    where season is not null and games_played >= 10 qualify leader_rank <= 10"""

PLAYER_CAREER_TOTALS = f"""
    select player_id,
        last(player_name order by game_date nulls first, game_id) filter (player_name is not null)
            as player_name,
        count(*) as games_played, count(distinct team_id) as teams,
        min(game_date) as first_game, max(game_date) as last_game, sum(points)::bigint as points,
        sum(rebounds)::bigint as rebounds, sum(assists)::bigint as assists,
        max(points) as best_points, {_shooting_pct_sql("fgm", "fga")} as fg_pct,
        {_shooting_pct_sql("fg3m", "fg3a")} as fg3_pct, {_shooting_pct_sql("ftm", "fta")} as ft_pct
    from {_PLAYED_LOGS} group by player_id"""

PLAYER_HOME_AWAY_SPLITS = f"""
    select player_id, case when matchup like '%vs.%' then 'home' else 'away' end as home_away,
        count(*) as games_played, {wins_sql()} as wins, {win_pct_sql()} as win_pct, {mean("points")} as ppg,
        {mean("plus_minus")} as avg_plus_minus, {true_shooting_sql()} as true_shooting_pct
    from {_PLAYED_LOGS} group by player_id, home_away"""

PLAYER_STINTS = f"""
    with numbered as (
        select *, row_number() over (partition by player_id order by game_date, game_id) as game_no,
            row_number() over (partition by player_id, team_id order by game_date, game_id)
                as team_game_no
        from {STAGED_PLAYER_LOGS} where team_id is not null and game_date is not null)
    select player_id, row_number() over career as stint_no, team_id, min(game_date) as first_game,
        max(game_date) as last_game, count(*) as games_listed,
        count(*) filter (minutes > 0) as games_played, lead(team_id) over career as next_team_id
    from numbered group by player_id, team_id, game_no - team_game_no
    window career as (partition by player_id order by min(game_no))"""

ROLLING_PLAYER_FORM = f"""
    select player_id, game_id, game_date, count(*) over recent as games,
        {mean("minutes", 1, "over recent")} as avg_minutes,
        {mean("points", 1, "over recent")} as ppg,
        {mean("fantasy_points", 1, "over recent")} as avg_fantasy_pts,
        {true_shooting_sql("over recent")} as true_shooting_pct
    from {_PLAYED_LOGS} where game_date is not null
    window recent as (partition by player_id order by game_date, game_id rows 9 preceding)"""

PLAYER_USAGE_RATE = f"""
    with player as (select *, fga + 0.44 * fta + turnovers as actions from {STAGED_PLAYER_LOGS}),
    team as (select *, fga + 0.44 * fta + turnovers as actions from {STAGED_TEAM_LOGS})
    select player_id, team_id, season, count(*) as games,
        sum(player.actions)::double as player_actions, sum(team.actions)::double as team_actions,
        sum(player.minutes) as player_minutes, sum(team.minutes) as team_minutes,
        (player_actions * team_minutes / 5) / nullif(team_actions * player_minutes, 0) as usage_rate
    from player join team using (game_id, team_id)
    where player.minutes > 0 and team.minutes > 0 and player.actions + team.actions is not null
    group by player_id, team_id, season"""
