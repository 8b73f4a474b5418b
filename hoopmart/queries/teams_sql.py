"""DuckDB SQL for team results, form and ratings."""

from hoopmart.queries.common_sql import STAGED_TEAM_LOGS, mean, win_pct_sql, wins_sql

SCHEDULED_TEAM_LOGS = (
    f"(from {STAGED_TEAM_LOGS} where season is not null and game_date is not null)"
)
_PAIRED_TEAM_LOGS = (
    f"(from {STAGED_TEAM_LOGS} qualify count(*) over (partition by game_id) = 2)"
)

GAME_RESULTS = f"""
    with sides as {_PAIRED_TEAM_LOGS}
    select game_id, home.season, home.game_date,
        home.team_id as home_team_id, away.team_id as away_team_id,
        home.points as home_points, away.points as away_points,
        home.points - away.points as margin, home.is_win as home_won
    from sides as home join sides as away using (game_id)
    where home.home_away = 'home' and away.home_away = 'away'"""

HEAD_TO_HEAD = f"""
    with sides as {_PAIRED_TEAM_LOGS}
    select team_id, opponent_id, count(*) as games, {wins_sql()} as wins,
        count(*) filter (not is_win) as losses, {win_pct_sql()} as win_pct,
        {mean("points - conceded")} as avg_margin, max(game_date) as last_meeting
    from sides
    join (select game_id, team_id as opponent_id, points as conceded from sides) using (game_id)
    where team_id != opponent_id group by team_id, opponent_id"""

TEAM_EFFICIENCY = f"""
    with sides as (
        select *, fga + 0.44 * fta + turnovers - offensive_rebounds as estimate from {_PAIRED_TEAM_LOGS}
        where points is not null and estimate is not null),
    games as (
        select own.team_id, own.season, own.points, other.points as conceded,
            (own.estimate + other.estimate) * 0.5 as possessions
        from sides as own join sides as other using (game_id) where own.team_id != other.team_id)
    select team_id, season, count(*) as games, avg(possessions)::double as pace,
        100 * sum(points) / nullif(sum(possessions), 0)::double as offensive_rating,
        100 * sum(conceded) / nullif(sum(possessions), 0)::double as defensive_rating,
        offensive_rating - defensive_rating as net_rating
    from games group by team_id, season"""

ROLLING_TEAM_FORM = f"""
    select team_id, game_id, season, game_date, count(*) over recent as games,
        {wins_sql("over recent")} as wins, games - wins as losses, {win_pct_sql("over recent")} as win_pct,
        {mean("points", 1, "over recent")} as avg_points,
        {mean("rebounds", 1, "over recent")} as avg_rebounds,
        {mean("assists", 1, "over recent")} as avg_assists,
        {mean("plus_minus", 1, "over recent")} as avg_plus_minus
    from {SCHEDULED_TEAM_LOGS}
    window recent as (partition by team_id, season order by game_date, game_id rows 9 preceding)"""

WIN_STREAKS = f"""
    with numbered as (
        select team_id, season, is_win,
            row_number() over (partition by team_id, season order by game_date, game_id) as game_no,
            row_number() over (partition by team_id, season, is_win order by game_date, game_id)
                as result_no
        from {SCHEDULED_TEAM_LOGS}),
    streaks as (
        select team_id, season, is_win, count(*) as length, max(game_no) as ended
        from numbered group by team_id, season, is_win, game_no - result_no)
    select team_id, season, sum(length)::bigint as games,
        coalesce(max(length) filter (is_win), 0) as longest_win_streak,
        coalesce(max(length) filter (not is_win), 0) as longest_loss_streak,
        arg_max(if(is_win, length, -length), ended) as current_streak
    from streaks group by team_id, season"""

STANDINGS_BY_DATE = f"""
    with lines as {SCHEDULED_TEAM_LOGS}
    select *, rank() over (partition by season, as_of order by win_pct desc) as win_pct_rank
    from (
        select season, as_of, team_id, count(*) as games_played, {wins_sql()} as wins,
            count(*) filter (not is_win) as losses, {win_pct_sql()} as win_pct
        from lines join (select distinct season, game_date as as_of from lines) using (season)
        where game_date <= as_of group by season, as_of, team_id)"""

STATE_ROLLUP = f"""
    select case grouping(season, state) when 0 then 'state' when 1 then 'season' else 'all' end
            as grain,
        season, state, count(distinct team_id) as teams, count(*) as team_games, {wins_sql()} as wins,
        {win_pct_sql()} as win_pct, {mean("points")} as avg_points
    from {STAGED_TEAM_LOGS} left join raw_teams on id = team_id group by rollup (season, state)"""

ADJUSTED_NET_RATING = f"""
    with recursive results as (
        from ({GAME_RESULTS}) where season is not null and margin is not null),
    sides as (
        select season, home_team_id as team_id, away_team_id as opponent_id, margin from results
        union all select season, away_team_id, home_team_id, -margin from results),
    ratings as (
        select distinct 0 as pass, season, team_id as rated, 0::double as rating from sides
        union all
        select pass + 1, sides.season, team_id, sum(margin + rating) / (count(*) + 1)
        from sides join ratings on ratings.season = sides.season and rated = opponent_id
        where pass < 20 group by all),
    final as (from ratings where pass = 20)
    select sides.season, team_id, count(*) as games, avg(margin) as avg_margin, own.rating,
        avg(other.rating) as schedule_strength
    from sides
    join final as own on own.season = sides.season and own.rated = team_id
    join final as other on other.season = sides.season and other.rated = opponent_id
    group by all"""
