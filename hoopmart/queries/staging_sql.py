"""DuckDB SQL for full and incremental builds of the staging tables."""

from hoopmart.queries.common_sql import STAGED_PLAYER_LOGS, STAGED_TEAM_LOGS, staged_sql


def _incremental_runs_sql(entity: str, lookback_days: int = 0) -> str:
    def build_run_cte(run_no: int, load_filter: str) -> str:
        watermark = f"(select max(game_date) from after_{run_no - 1})"
        return f"""after_{run_no} as (
            select * from (
                select * from after_{run_no - 1}
                union all
                select *, {run_no} from {staged_sql(entity, load_filter)}
                where {watermark} is null or game_date > {watermark} - {lookback_days})
            qualify run_no = max(run_no) over (partition by game_id, {entity}_id))"""

    return f"""
        with after_1 as (
            select *, 1::bigint as run_no from {staged_sql(entity, "loaded_at < '2025-01-15'")}),
        {build_run_cte(2, "loaded_at < '2026-01-15'")},
        {build_run_cte(3, "true")}
        select * from after_3"""


STAGE_TEAM_LOGS = f"select * from {STAGED_TEAM_LOGS}"
STAGE_PLAYER_LOGS = f"select * from {STAGED_PLAYER_LOGS}"
INCREMENTAL_TEAM_STAGING = _incremental_runs_sql("team")
INCREMENTAL_PLAYER_STAGING = _incremental_runs_sql("player")
LOOKBACK_STAGING = _incremental_runs_sql("player", lookback_days=14)

MERGE_CORRECTIONS = f"""
    select merged.*, case
        when later.game_id is null then 'kept' when earlier.game_id is null then 'inserted'
        when earlier is not distinct from later then 'unchanged' else 'updated' end as outcome
    from {STAGED_TEAM_LOGS} as merged
    left join {staged_sql("team", "loaded_at < '2025-01-15'")} as earlier using (game_id, team_id)
    left join {staged_sql("team", "loaded_at >= '2025-01-15'")} as later using (game_id, team_id)"""

STAGING_GAPS = f"""
    with stored as (select * exclude (run_no) from ({INCREMENTAL_TEAM_STAGING}))
    select wanted.season, count(*) as lines, count(*) filter (stored.game_id is null) as missing,
        count(stored.game_id) filter (stored is distinct from wanted) as outdated
    from {STAGED_TEAM_LOGS} as wanted left join stored using (game_id, team_id) group by all"""
