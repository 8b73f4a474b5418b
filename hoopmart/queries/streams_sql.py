"""DuckDB SQL for the final output of streaming jobs that have no equivalent batch query."""

from hoopmart.queries.common_sql import GAME_DATE_SQL, mean, wins_sql
from hoopmart.queries.embeddings_sql import latest_pending_sql, with_vector
from hoopmart.queries.ingest_sql import FEED_VIOLATIONS
from hoopmart.queries.retrieval_sql import STORE_PROMPTS
from hoopmart.queries.teams_sql import SCHEDULED_TEAM_LOGS

CURRENT_TEAM_FORM = f"""
    select team_id, season, count(*) as games, {wins_sql()} as wins,
        arg_min(game_id, games_ago) as last_game_id, max(game_date) as last_game_date,
        {mean("points")} as avg_points, {mean("plus_minus")} as avg_plus_minus
    from (
        select *, row_number() over (
            partition by team_id, season order by game_date desc, game_id desc) as games_ago
        from {SCHEDULED_TEAM_LOGS})
    where games_ago <= 10 group by team_id, season"""

WEEKLY_LOADS = f"""
    select date_trunc('week', loaded_at)::date as week_start, count(*) as row_count,
        count(*) - count(delay) as undated_rows, count(*) filter (delay > 1) as late_rows,
        max(delay) as max_delay_days
    from (select loaded_at, loaded_at::date - {GAME_DATE_SQL} as delay from raw_player_game_logs)
    group by week_start"""

CURRENT_VECTORS = f"""
    select entity_type, entity_id, entity_name, summary, record_id, embedding
    from {with_vector(latest_pending_sql("entity_name is not null"))}"""

LOGGED_PROMPTS = f"""
    select question_id, asked_at, hit_count, best_type, best_id, prompt from {STORE_PROMPTS}"""

FEED_LEDGER = f"""
    select response_id, endpoint,
        case when (endpoint = 'teams' or endpoint in ('team_logs', 'player_logs')
                and season_type = 'Regular Season') is not true then 'skipped'
            when faulty then 'rejected' else 'loaded' end as status,
        case when status = 'loaded' then json_array_length(body, '$.rowSet')::bigint else 0 end
            as rows_loaded
    from feed_responses
    left join (select distinct response_id, true as faulty from ({FEED_VIOLATIONS}))
        using (response_id)"""
