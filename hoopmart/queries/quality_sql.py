"""DuckDB SQL for the data quality checks."""

from hoopmart.queries.common_sql import GAME_DATE_SQL, latest_rows_sql, staged_sql
from hoopmart.schemas import RAW_TABLES, VECTOR_STORE


def _union_both_logs(build_query) -> str:
    return " union all ".join(
        f"({build_query(entity)})" for entity in ("team", "player")
    )


_NOT_NULL_COLUMNS = {
    "team": ["game_id", "team_id", "is_win"],
    "player": ["game_id", "player_id"],
}

NOT_NULL_CHECKS = _union_both_logs(lambda entity: f"""
    select 'stg_{entity}_game_logs' as model, column_name, rows_checked,
        rows_checked - filled as null_rows,
        if(column_name in {_NOT_NULL_COLUMNS[entity]}, if(null_rows = 0, 'pass', 'fail'), 'untested') status
    from (
        unpivot (select count(*) as rows_checked, count(columns(*)) from {staged_sql(entity)})
        on columns(* exclude (rows_checked)) into name column_name value filled)""")

SCHEMA_CONTRACT = " union all ".join(
    f"""select '{spec.name}' as table_name, '{field.name}' as column_name, '{rule}' as rule,
        count(*) filter ({violation_condition}) as violations, count(*) as rows_checked from {spec.name}"""
    for spec in (*RAW_TABLES, VECTOR_STORE)
    for field in spec.fields
    for rule, rule_applies, violation_condition in [
        ("required", field.required, f"{field.name} is null"),
        ("width", field.width, f"length({field.name}) > {field.width}"),
        ("vector_size", field.name == "embedding", "len(embedding) != 64"),
    ]
    if rule_applies
)

FANTASY_SCORE_AUDIT = f"""
    select game_id, player_id, fantasy_pts as fantasy_points,
        (pts + 1.2 * reb + 1.5 * ast + 3 * (stl + blk) - tov)::double as earned_points
    from {latest_rows_sql("player")} where abs(fantasy_pts - earned_points) >= 0.05"""

DUPLICATE_KEY_REPORT = """
    select table_name, season_id, game_id, entity_type, id, row_count, versions from (
        select 'raw_team_game_logs' as table_name, season_id, game_id, team_id as id,
            count(*) as row_count, count(distinct content) as versions
        from (select * exclude (loaded_at) from raw_team_game_logs) as content group by all
        union all by name
        select 'raw_player_game_logs' as table_name, game_id, player_id as id,
            count(*) as row_count, count(distinct content) as versions
        from (select * exclude (loaded_at) from raw_player_game_logs) as content group by all
        union all by name
        select 'entity_embeddings' as table_name, entity_type, entity_id as id,
            count(*) as row_count, count(distinct (entity_name, summary)) as versions
        from entity_embeddings group by all)
    where row_count > 1"""

ORPHAN_REFERENCES = f"""
    with teams as {latest_rows_sql("team")}, players as {latest_rows_sql("player")}
    select rule, team_id, count(*) as orphan_rows, count(distinct game_id) as games,
        min(game_id) as first_game_id
    from (
        select 'team_log_team' as rule, team_id, game_id
        from teams anti join raw_teams on id = team_id
        union all
        select 'player_log_team', team_id, game_id from players anti join raw_teams on id = team_id
        union all
        select 'player_log_game', team_id, game_id
        from players anti join teams using (game_id, team_id))
    group by all"""

LOAD_AUDIT = _union_both_logs(lambda entity: f"""
    with lines as (
        select loaded_at, {GAME_DATE_SQL} as day, count(*) as copies,
            loaded_at = min(loaded_at) over (partition by game_id, {entity}_id) as is_new
        from raw_{entity}_game_logs group by game_id, {entity}_id, loaded_at, day),
    marked as (
        select *, max(day) over (
                order by loaded_at groups between unbounded preceding and 1 preceding) as mark,
            mark is not null and not coalesce(day > mark, false) as skipped
        from lines)
    select 'raw_{entity}_game_logs' as table_name, loaded_at, sum(copies)::bigint as row_count,
        count(*) as line_count, count(*) filter (is_new) as new_lines, mark,
        count(*) filter (skipped and is_new) as skipped_new,
        count(*) filter (skipped and not is_new) as skipped_known
    from marked group by all""")

_STAT_COLUMNS = (
    """min pts fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb reb ast stl blk
    tov pf plus_minus fantasy_pts""".split()
)

STAT_CORRECTIONS = f"""
    select game_id, player_id, loaded_at, column_name,
        lag(loaded_at) over history as previous_loaded_at,
        lag(new_value) over history as old_value, new_value
    from (
        select game_id, player_id, loaded_at, unnest({_STAT_COLUMNS}) as column_name,
            unnest([{", ".join(_STAT_COLUMNS)}]::double[]) as new_value
        from (select distinct * from raw_player_game_logs))
    window history as (partition by game_id, player_id, column_name order by loaded_at)
    qualify previous_loaded_at is not null and old_value is distinct from new_value"""

BOX_SCORE_CONSISTENCY = _union_both_logs(lambda entity: f"""
    from (
        select '{entity}' as entity_type, game_id, {entity}_id as entity_id, unnest([
            case when pts != 2 * fgm + fg3m + ftm then 'points' end,
            case when reb != oreb + dreb then 'rebounds' end,
            case when fgm > fga or fg3m > fg3a or ftm > fta then 'attempts' end,
            case when fg_pct not between 0 and 1 or fg3_pct not between 0 and 1
                or ft_pct not between 0 and 1 then 'rate' end,
            case when min < 0 then 'minutes' end]) as rule
        from {latest_rows_sql(entity)})
    where rule is not null""")

BOX_SCORE_RECONCILIATION = f"""
    select game_id, team_id, count(player_id) as players,
        max(team.pts) as team_points, sum(player.pts)::bigint as player_points,
        max(team.reb) as team_rebounds, sum(player.reb)::bigint as player_rebounds,
        max(team.ast) as team_assists, sum(player.ast)::bigint as player_assists,
        case when count(season_id) = 0 then 'no_team_row' when players = 0 then 'no_player_rows'
            when team_points != player_points or team_rebounds != player_rebounds
                or team_assists != player_assists then 'mismatch'
            when team_points + player_points + team_rebounds + player_rebounds + team_assists
                + player_assists is null then 'unknown'
            else 'ok' end as status
    from {latest_rows_sql("team")} as team
    full join (from {latest_rows_sql("player")} where team_id is not null) as player using (game_id, team_id)
    group by game_id, team_id"""

LABEL_CONFLICTS = _union_both_logs(lambda entity: f"""
    select '{entity}' as entity_type, entity_id, count(*) as name_count,
        first(name order by uses desc, name) filter (name is not null) as usual_name,
        max(uses) filter (name is not null) as usual_rows,
        (sum(uses) - usual_rows)::bigint as other_rows
    from (
        select {entity}_id as entity_id, {entity}_name as name, count(*) as uses
        from {latest_rows_sql(entity)} group by all)
    group by entity_id having count(*) > 1""")

_LAST_LOADS = _union_both_logs(lambda entity: f"""
    select '{entity}' as entity_type, {entity}_id as entity_id, max(loaded_at) as last_loaded_at
    from raw_{entity}_game_logs group by all""")

EMBEDDING_FRESHNESS = f"""
    select entity_type, entity_id, last_loaded_at, last_embedded_at,
        coalesce(copies, 0) as stored_rows,
        case when copies is null then 'missing' when last_loaded_at is null then 'orphaned'
            when last_loaded_at > last_embedded_at then 'stale' else 'fresh' end as status
    from ({_LAST_LOADS})
    full join (
        select entity_type, entity_id, max(embedded_at) as last_embedded_at, count(*) as copies
        from entity_embeddings group by all) using (entity_type, entity_id)"""
