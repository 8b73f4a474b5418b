"""DuckDB reference SQL for summaries, change detection and the vector store (offline model)."""

from hoopmart.queries.common_sql import is_complete_vector_sql, staged_sql
from hoopmart.queries.marts_sql import (
    PLAYER_SEASON_STATS,
    TEAM_SEASON_STATS,
    nightly_staging_sql,
    player_mart_sql,
    team_mart_sql,
)


def _format_or_na(column: str, pattern: str = "%.1f") -> str:
    return f"coalesce(printf('{pattern}', {column}), 'N/A')"


def _format_percent(column: str) -> str:
    return _format_or_na(f"100 * {column}", "%.1f%%")


# Summary templates, with a placeholder for each formatted value.
_TEAM_SUMMARY_TEMPLATE = (
    "The {} ({}) have a {}-{} record ({} win rate) in the {} season, averaging {} PPG, {} RPG,"
    " {} APG, {} net rating. Home win rate: {}, Away win rate: {}. Ranked {} in win percentage,"
    " {} in net rating."
)
_PLAYER_SUMMARY_TEMPLATE = (
    "{} ({}) played {} games averaging {} PPG, {} RPG, {} APG, {} SPG, {} BPG with a {} true"
    " shooting percentage and {} plus/minus. Shoots {} FG, {} 3PT, {} FT."
)

_TEAM_SUMMARY = f"""format('{_TEAM_SUMMARY_TEMPLATE}',
    {_format_or_na("team_name", "%s")}, {_format_or_na("team_abbreviation", "%s")}, wins, losses,
    {_format_percent("win_pct")}, {_format_or_na("season", "%s")}, {_format_or_na("avg_points")},
    {_format_or_na("avg_rebounds")}, {_format_or_na("avg_assists")}, {_format_or_na("avg_plus_minus", "%+.1f")},
    {_format_percent("home_win_pct")}, {_format_percent("away_win_pct")}, win_pct_rank, net_rating_rank)"""

_PLAYER_SUMMARY = f"""format('{_PLAYER_SUMMARY_TEMPLATE}',
    {_format_or_na("player_name", "%s")}, {_format_or_na("team_abbreviation", "%s")}, games_played,
    {_format_or_na("ppg")}, {_format_or_na("rpg")}, {_format_or_na("apg")}, {_format_or_na("spg")}, {_format_or_na("bpg")},
    {_format_percent("true_shooting_pct")}, {_format_or_na("avg_plus_minus", "%+.1f")},
    {_format_percent("fg_pct")}, {_format_percent("fg3_pct")}, {_format_percent("ft_pct")})"""

TEAM_SUMMARIES = f"""
    select team_id, team_abbreviation, team_name, season, {_TEAM_SUMMARY} as summary
    from ({TEAM_SEASON_STATS})"""

PLAYER_SUMMARIES = f"""
    select player_id, player_name, team_id, team_abbreviation, {_PLAYER_SUMMARY} as summary
    from ({PLAYER_SEASON_STATS})"""


def _records_from_logs_sql(team_logs: str, player_logs: str) -> str:
    return f"""
    select 'team' as entity_type, team_id as entity_id, coalesce(team_name, 'N/A') as entity_name,
        {_TEAM_SUMMARY} as summary
    from ({team_mart_sql(team_logs)})
    qualify row_number() over (
        partition by team_id order by season desc, games_played desc, summary, entity_name) = 1
    union all
    select 'player', player_id, coalesce(player_name, 'N/A') as entity_name,
        {_PLAYER_SUMMARY} as summary
    from ({player_mart_sql(player_logs)})
    qualify row_number() over (
        partition by player_id order by games_played desc, team_id, summary, entity_name) = 1"""


def _entity_records_sql(log_filter: str) -> str:
    return _records_from_logs_sql(
        staged_sql("team", log_filter), staged_sql("player", log_filter)
    )


ENTITY_RECORDS = _entity_records_sql("true")


def with_hashed_vector(relation: str, text_column: str) -> str:
    """Return a subquery that adds the offline embedding of ``text_column`` as ``hashed``."""
    tokens = rf"regexp_extract_all(lower({text_column}), '[\p{{L}}\p{{N}}]+')"
    return f"""(
        select * exclude (slots),
            [len([s for s in slots if s = i]) - len([s for s in slots if s = i + 64])
                for i in range(64)]::float[] as hashed
        from (select *, [('0x' || md5(w)[:8])::bigint % 128 for w in {tokens}] as slots
            from {relation}))"""


_CACHED_VECTORS = f"""(
    select distinct summary, embedding as cached from embedding_cache
    where model_id = 'embed-v2' and {is_complete_vector_sql("embedding")})"""


def with_vector(records: str) -> str:
    """Return a subquery that adds the ``cached`` vector and ``embedding`` (computed on a miss)."""
    return f"""(select *, coalesce(cached, hashed) as embedding
        from {with_hashed_vector(records, "summary")} left join {_CACHED_VECTORS} using (summary))"""


def latest_pending_sql(condition: str = "true") -> str:
    return f"""(from pending_summaries where {condition}
        qualify record_id = max(record_id) over (partition by entity_type, entity_id))"""


DETECT_CHANGES = f"""
    select entity_type, entity_id, entity_name, summary, record_id,
        if((entity_type, entity_id) in (select (entity_type, entity_id) from entity_embeddings),
            'changed', 'new') as reason
    from {latest_pending_sql()} anti join entity_embeddings using (entity_type, entity_id, summary)"""

ATTACH_CACHED_VECTORS = f"""
    select entity_type, entity_id, entity_name, summary, cached is not null as cache_hit,
        cached as embedding
    from ({DETECT_CHANGES}) left join {_CACHED_VECTORS} using (summary)"""

REFRESH_COUNTS = f"""
    select total, changed, total - changed as unchanged, cached, changed - cached as fresh,
        fresh_texts, ceil(fresh_texts / 50)::bigint as model_calls
    from (
        select (select count(*) from {latest_pending_sql()}) as total, count(*) as changed,
            count(*) filter (cache_hit) as cached,
            count(distinct summary) filter (not cache_hit) as fresh_texts
        from ({ATTACH_CACHED_VECTORS}))"""

EMBED_TEXTS = f"""
    select record_id, hashed as embedding
    from {with_hashed_vector("pending_summaries", "summary")}"""

RESUME_EMBEDDING_RUN = f"""
    select entity_type, entity_id, entity_name, summary, embedding, cached is not null as from_cache
    from {with_vector(f"({DETECT_CHANGES})")} where entity_name is not null"""

PRUNE_EMBEDDING_CACHE = f"""
    with queued as {latest_pending_sql()}
    from (
        select summary, cached as embedding,
            (select count(*) from entity_embeddings e where e.summary = c.summary) as stored_rows,
            (select count(*) from queued q where q.summary = c.summary) as pending_records
        from {_CACHED_VECTORS} as c)
    where stored_rows + pending_records > 0"""

_NUMBER_PATTERN = r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*"
_PARSED_UPDATES = rf"""(
    select *, coalesce(len([x for x in embedding if isfinite(x)]) = len(embedding), false) readable
    from (
        select distinct *,
            case when regexp_full_match(vector_text, '\s*\[(\s*|{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*)\]\s*')
                then [try_cast(x as float) for x in regexp_extract_all(vector_text, '[-+.eE0-9]+')]
            end as embedding
        from embedding_updates))"""


def _violation_sql(column: str, rule: str, condition: str, size: str = "null") -> str:
    return f"""select update_id, '{column}' as column_name, '{rule}' as rule,
        {size}::bigint as found_size from updates where {condition}"""


_MAX_LENGTHS = {"entity_type": 20, "entity_name": 100, "summary": 2000}
_VIOLATION_QUERIES = [
    *(
        _violation_sql(c, "required", f"{c} is null")
        for c in (*_MAX_LENGTHS, "entity_id", "vector_text")
    ),
    *(
        _violation_sql(c, "width", f"length({c}) > {n}", f"length({c})")
        for c, n in _MAX_LENGTHS.items()
    ),
    _violation_sql(
        "vector_text", "vector_format", "vector_text is not null and not readable"
    ),
    _violation_sql(
        "vector_text",
        "vector_size",
        "readable and len(embedding) != 64",
        "len(embedding)",
    ),
]

EMBEDDING_UPDATE_VIOLATIONS = (
    f"with updates as {_PARSED_UPDATES} {' union all '.join(_VIOLATION_QUERIES)}"
)


def _upsert_sql(store: str, records: str) -> str:
    return f"""
        with stored as (from {store}), incoming as ({records})
        select entity_type, entity_id, entity_name, summary, embedding, embedded_at from incoming
        union all select * from stored anti join incoming using (entity_type, entity_id)"""


LATEST_VALID_UPDATES = f"""
    from {_PARSED_UPDATES} anti join ({EMBEDDING_UPDATE_VIOLATIONS}) using (update_id)
    qualify row_number() over (
        partition by entity_type, entity_id order by embedded_at desc, update_id desc) = 1"""

UPSERT_EMBEDDINGS = _upsert_sql("entity_embeddings", LATEST_VALID_UPDATES)


def _refresh_store_sql(store: str, log_filter: str, as_of: str) -> str:
    changed = f"""(
        from ({_entity_records_sql(log_filter)}) anti join stored using (entity_type, entity_id, summary))"""
    return _upsert_sql(
        store, f"select *, timestamp '{as_of}' embedded_at from {with_vector(changed)}"
    )


_MID_SEASON_STORE = _refresh_store_sql(
    "entity_embeddings", "loaded_at < '2026-01-15'", "2026-01-15"
)
REFRESH_EMBEDDINGS = _refresh_store_sql(f"({_MID_SEASON_STORE})", "true", "2026-04-15")

_IS_STORED = "(entity_type, entity_id) in (select (entity_type, entity_id) from entity_embeddings)"

FEED_TO_VECTOR_STORE = f"""
    with changed as materialized (
        from ({_records_from_logs_sql(nightly_staging_sql("team"), nightly_staging_sql("player"))})
        anti join entity_embeddings using (entity_type, entity_id, summary))
    select entity_type, entity_id, entity_name, summary, embedding,
        timestamp '2026-04-15 09:00:00' as embedded_at,
        if({_IS_STORED}, 'updated', 'inserted') as outcome
    from {with_vector("changed")}
    union all
    select *, 'kept' from entity_embeddings anti join changed using (entity_type, entity_id)"""

_INVALID_COLUMNS = ", ".join(
    f"if({column} is null or length({column}) > {max_length}, '{column}', null)"
    for column, max_length in sorted(_MAX_LENGTHS.items())
)

CHECKED_EMBEDDING_RUN = f"""
    with judged as (
        select *, nullif(concat_ws(',', {_INVALID_COLUMNS}), '') as offenders, case
            when record_id < max(record_id) over (partition by entity_type, entity_id)
                then 'superseded'
            when offenders is not null then 'rejected'
            when list_contains(stored, summary) then 'unchanged'
            when stored is not null then 'updated' else 'inserted' end as outcome
        from {with_vector("pending_summaries")} left join (
            select entity_type, entity_id, list(summary) as stored
            from entity_embeddings group by all
        ) using (entity_type, entity_id))
    select record_id, entity_type, entity_id, outcome,
        if(outcome = 'rejected', offenders, null) as bad_columns,
        if(outcome in ('updated', 'inserted'), embedding, null) as embedding,
        if(bool_or(outcome in ('updated', 'inserted')) over (partition by entity_type, entity_id),
            1, coalesce(len(stored), 0)) as stored_rows
    from judged"""

_LATEST_STORED = """(
    select * exclude (embedding) from entity_embeddings
    qualify row_number() over (
        partition by entity_type, entity_id order by embedded_at desc, summary, entity_name) = 1)"""

REEMBED_STORE = f"""
    select entity_type, entity_id, entity_name, summary, embedding,
        timestamp '2026-04-15' as embedded_at
    from {with_vector(_LATEST_STORED)}"""

STORE_MODEL_CHECK = """
select table_name, model_id, vector_size, count(*) as row_count,
    case when vector_size is null then 'no_vector'
        when model_id is distinct from 'embed-v2' then 'wrong_model'
        when vector_size != 64 then 'wrong_size' else 'ok' end as status
from (
    select 'entity_embeddings', 'embed-v2', len(embedding) from entity_embeddings
    union all select 'embedding_cache', model_id, len(embedding) from embedding_cache
    union all select 'questions', 'embed-v2', len(embedding) from questions
) as vectors (table_name, model_id, vector_size)
group by table_name, model_id, vector_size
"""
