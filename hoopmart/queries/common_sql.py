"""DuckDB SQL fragments shared by the reference queries, independent of the Spark code."""

GAME_DATE_SQL = """case when regexp_matches(game_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    and game_date not like '0000%' then try_cast(game_date[:10] as date) end"""

_COMMON_COLUMNS = f"""{GAME_DATE_SQL} as game_date, matchup, coalesce(wl = 'W', false) as is_win,
    min as minutes, pts as points, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
    oreb as offensive_rebounds, dreb as defensive_rebounds, reb as rebounds, ast as assists,
    stl as steals, blk as blocks, tov as turnovers, pf as personal_fouls, plus_minus"""

STAGED_COLUMNS = {
    "team": f"""game_id, team_id, team_abbreviation, team_name, season_id,
        case when regexp_full_match(season_id[2:5], '[0-9]{{4}}')
            then printf('%s-%02d', season_id[2:5], (season_id[2:5]::int + 1) % 100) end as season,
        {_COMMON_COLUMNS}, case when matchup like '%vs.%' then 'home' else 'away' end as home_away""",
    "player": f"""game_id, player_id, player_name, team_id, team_abbreviation,
        {_COMMON_COLUMNS}, fantasy_pts as fantasy_points""",
}


def latest_rows_sql(entity: str, condition: str = "true") -> str:
    """Return a subquery that filters raw logs by ``condition`` and keeps the latest row per key."""
    return f"""(select * from raw_{entity}_game_logs where {condition}
        qualify row_number() over (
            partition by game_id, {entity}_id order by loaded_at desc) = 1)"""


def staged_sql(entity: str, condition: str = "true") -> str:
    return (
        f"(select {STAGED_COLUMNS[entity]} from {latest_rows_sql(entity, condition)})"
    )


def ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides exactly (inputs up to six decimals), rounding half away from zero."""
    n, d = (
        f"(({x})::decimal(30, 6) * 1000000)::hugeint" for x in (numerator, denominator)
    )
    scaled_quotient = (
        f"({2 * 10**scale} * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)"
    )
    return f"(sign({n}) * sign({d}) * ({scaled_quotient}))::double / {10**scale}"


def mean(column: str, scale: int = 1, over: str = "") -> str:
    return ratio_sql(
        f"sum(({column})::decimal(24, 6)) {over}", f"count({column}) {over}", scale
    )


def wins_sql(over: str = "") -> str:
    return f"count(*) filter (is_win) {over}"


def win_pct_sql(over: str = "") -> str:
    return ratio_sql(wins_sql(over), f"count(*) {over}", 3)


def true_shooting_sql(over: str = "") -> str:
    return ratio_sql(
        f"sum(points) {over}", f"2 * (sum(fga) {over} + 0.44 * sum(fta) {over})", 3
    )


def is_complete_vector_sql(vector: str) -> str:
    return f"(len({vector}) = 64 and len([x for x in {vector} if isfinite(x)]) = 64)"


def is_usable_vector_sql(vector: str) -> str:
    return f"({is_complete_vector_sql(vector)} and len([x for x in {vector} if x != 0]) > 0)"


STAGED_TEAM_LOGS = staged_sql("team")
STAGED_PLAYER_LOGS = staged_sql("player")
