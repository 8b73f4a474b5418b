"""DuckDB SQL for the expected results of feed and CSV ingestion."""

from hoopmart.queries.common_sql import STAGED_COLUMNS, staged_sql
from hoopmart.schemas import (
    RAW_PLAYER_LOGS,
    RAW_TABLES,
    RAW_TEAM_LOGS,
    RAW_TEAMS,
    Field,
    TableSpec,
)

_ENDPOINT_BY_TABLE = {
    RAW_TEAMS: "teams",
    RAW_TEAM_LOGS: "team_logs",
    RAW_PLAYER_LOGS: "player_logs",
}
RAW_LOGS = {"team": RAW_TEAM_LOGS, "player": RAW_PLAYER_LOGS}


def _cast_field_sql(field: Field) -> str:
    """Return a SQL expression that casts the ``text_<name>`` column to the field's type."""
    text_col = f"text_{field.name}"
    if field.type == "string":
        return text_col
    is_numeric = (
        rf"regexp_full_match({text_col}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    if field.type == "double":
        as_double = f"try_cast({text_col} as double)"
        return f"case when {is_numeric} and isfinite({as_double}) then {as_double} end"
    as_decimal = f"try_cast({text_col} as decimal(38, 18))"
    return f"case when {is_numeric} and {as_decimal} = floor({as_decimal}) then try_cast({as_decimal} as bigint) end"


def _typed_columns_sql(spec: TableSpec) -> str:
    """Return a select list of the typed columns and their schema violations (``cell_breaches``)."""
    checks = []
    for field in spec.fields:
        text_col = f"text_{field.name}"
        checks.append(f"""{{'column_name': '{field.name}', 'rule': case
                when {text_col} is null then {"'required'" if field.required else "null"}
                when {_cast_field_sql(field)} is null then 'type'
                when length({text_col}) > {field.width or "null"} then 'width' end}}""")
    typed_columns = ", ".join(
        f"{_cast_field_sql(field)} as {field.name}" for field in spec.fields
    )
    return f"{typed_columns}, [b for b in [{', '.join(checks)}] if b.rule is not null] as cell_breaches"


_PARSED_RESPONSES = """(
    select * exclude (body, reply),
        [lower(h) for h in json_extract_string(reply, '$.headers[*]')] as headers,
        json_extract(reply, '$.rowSet[*]') as entries
    from (select *, case when json_valid(body) then body::json end as reply from feed_responses)
    where json_type(reply, '$.headers') = 'ARRAY' and json_type(reply, '$.rowSet') = 'ARRAY'
        and len([t for t in json_type(reply, '$.headers[*]') if t != 'VARCHAR']) = 0
        and len([t for t in json_type(reply, '$.rowSet[*]') if t != 'ARRAY']) = 0)"""


def _feed_rows_sql(spec: TableSpec) -> str:
    text_columns = ", ".join(
        f"nullif(cells[list_position(headers, '{name}')], '') as text_{name}"
        for name in spec.columns
    )
    return f"""(
        select response_id, row_no, season, season_type, {_typed_columns_sql(spec)},
            case when len(cells) = len(headers) then cell_breaches
                else [{{'column_name': null, 'rule': 'row_length'}}] end as breaches
        from (
            select *, {text_columns} from (
                select * exclude (entries), generate_subscripts(entries, 1) as row_no,
                    json_extract_string(unnest(entries), '$[*]') as cells
                from {_PARSED_RESPONSES} where endpoint = '{_ENDPOINT_BY_TABLE[spec]}')))"""


def _request_filter_sql(spec: TableSpec, season_filter: str) -> str:
    return (
        "true"
        if spec == RAW_TEAMS
        else f"season_type = 'Regular Season' and {season_filter}"
    )


def extracted_rows_sql(spec: TableSpec, season_filter: str = "true") -> str:
    return f"""(
        select response_id, row_no, season, {", ".join(spec.columns)}
        from {_feed_rows_sql(spec)} where {_request_filter_sql(spec, season_filter)}
        qualify max(len(breaches)) over (partition by response_id) = 0)"""


def deduplicate_feed_sql(source_sql: str, key_columns: str) -> str:
    return f"""(select * from {source_sql}
        qualify row_number() over (
            partition by {key_columns} order by response_id desc, row_no desc) = 1)"""


def season_rows_sql(spec: TableSpec) -> str:
    return deduplicate_feed_sql(
        extracted_rows_sql(spec, "season = '2025-26'"), ", ".join(spec.key)
    )


def _union_raw_tables(build_query) -> str:
    return " union all ".join(f"({build_query(spec)})" for spec in RAW_TABLES)


EXTRACT_TEAMS = f"select * exclude (season) from {extracted_rows_sql(RAW_TEAMS)}"
EXTRACT_TEAM_LOGS = f"select * from {extracted_rows_sql(RAW_TEAM_LOGS)}"
EXTRACT_PLAYER_LOGS = f"select * from {extracted_rows_sql(RAW_PLAYER_LOGS)}"

FEED_VIOLATIONS = _union_raw_tables(lambda spec: f"""
    select response_id, b.rule, b.column_name, '{_ENDPOINT_BY_TABLE[spec]}' as endpoint,
        count(*) as violations
    from (select response_id, unnest(breaches) as b from {_feed_rows_sql(spec)}) group by all
    union all
    select response_id, 'unreadable', null, endpoint, 1
    from feed_responses anti join {_PARSED_RESPONSES} using (response_id)
    where endpoint = '{_ENDPOINT_BY_TABLE[spec]}'""")

FEED_SCHEMA_DRIFT = _union_raw_tables(lambda spec: f"""
    select endpoint, column_name, if(list_contains(headers, column_name), 'extra', 'missing') drift,
        count(distinct response_id) as responses,
        min(fetched_at) as first_seen, max(fetched_at) as last_seen
    from (select * exclude (entries), unnest(headers || {spec.columns}) as column_name
        from {_PARSED_RESPONSES} where endpoint = '{_ENDPOINT_BY_TABLE[spec]}')
    where list_contains(headers, column_name) != list_contains({spec.columns}, column_name)
    group by all""")

LOAD_SEASON = _union_raw_tables(
    lambda spec: f"""
    with loaded as {season_rows_sql(spec)}
    select '{spec.name}' as table_name, count(*) as responses,
        count(*) filter (response_id not in (select response_id from {_PARSED_RESPONSES})
            or response_id in (select response_id from {_feed_rows_sql(spec)} where len(breaches) > 0)
        ) as rejected_responses,
        (select count(*) from loaded) as rows_loaded,
        (select sum({"null::int" if spec == RAW_TEAMS else "pts"}) from loaded)::bigint total_points
    from feed_responses
    where endpoint = '{_ENDPOINT_BY_TABLE[spec]}' and {_request_filter_sql(spec, "season = '2025-26'")}"""
)

_SEASONS = ["2020-21", "2021-22", "2022-23", "2023-24", "2024-25", "2025-26"]

BACKFILL_SEASONS = " union all ".join(f"""(
    with stored as {staged_sql(entity)},
    sent as (
        select season as sent_for, * exclude (season)
        from {deduplicate_feed_sql(extracted_rows_sql(spec, f"season in {_SEASONS}"), f"game_id, {entity}_id")}),
    typed as (select {STAGED_COLUMNS[entity]} from sent),
    compared as (
        select sent_for, stored.game_id is null as is_new, differing.game_id is not null as differs
        from sent left join stored using (game_id, {entity}_id)
        left join (from typed except from stored) as differing using (game_id, {entity}_id))
    select 'stg_{entity}_game_logs' as model, season, count(*) filter (is_new) as inserted,
        count(*) filter (differs and not is_new) as updated,
        count(*) filter (not differs) as unchanged
    from (select unnest({_SEASONS}) as season) left join compared on sent_for = season
    group by season)""" for entity, spec in RAW_LOGS.items())

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _parse_csv_sql(spec: TableSpec) -> str:
    text_columns = ", ".join(
        f"""nullif(if(cells[{i}] like '"%', replace(cells[{i}][2:-2], '""', '"'), cells[{i}]), '')
            as text_{name}"""
        for i, name in enumerate(spec.columns, start=1)
    )
    return rf"""(
        select file_id, line_no, {_typed_columns_sql(spec)},
            not regexp_full_match(line || ',', '(({_CSV_FIELD_PATTERN}),){{{len(spec.fields)}}}')
                or len(cell_breaches) > 0 as is_bad
        from (
            select *, regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1) as cells, {text_columns}
            from (
                select file_id, generate_subscripts(lines, 1) as line_no, unnest(lines) as line
                from (select *, regexp_split_to_array(csv_text, '\r?\n') as lines
                    from staged_csv_files where target_table = '{spec.name}'))
            where line_no > 1 and line != ''))"""


CSV_BULK_LOAD = _union_raw_tables(lambda spec: f"""
    select file_id, target_table, if(bool_or(is_bad), 'aborted', 'loaded') as status,
        count(line_no) as data_lines, count(*) filter (is_bad) as bad_lines,
        min(line_no) filter (is_bad) as first_bad_line,
        if(bool_or(is_bad), 0, count(line_no)) as rows_loaded
    from staged_csv_files left join {_parse_csv_sql(spec)} using (file_id)
    where target_table = '{spec.name}' group by file_id, target_table""")

CSV_RELOAD_PLAYER_LOGS = f"""
    select * exclude (cell_breaches, is_bad) from {_parse_csv_sql(RAW_PLAYER_LOGS)}
    qualify not bool_or(is_bad) over (partition by file_id)"""

CSV_EXPORT = """
    select * exclude (loaded_at) replace (
        nullif(game_id, '') as game_id, nullif(player_name, '') as player_name,
        nullif(team_abbreviation, '') as team_abbreviation, nullif(game_date, '') as game_date,
        nullif(matchup, '') as matchup, nullif(wl, '') as wl)
    from raw_player_game_logs"""
