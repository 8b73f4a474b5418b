"""Data quality checks on raw and staged logs: nulls, keys, loads, corrections and consistency."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from hoopmart.operators.keys import aggregate, with_merge_outcome, union_all
from hoopmart.operators.sieve import BloomFilter
from hoopmart.plans.staging import (
    GAME_DATE,
    PLAYER_LOGS,
    TEAM_LOGS,
    StagingModel,
    deduplicate_logs,
    stage_logs,
)
from hoopmart.schemas import (
    PLAYER_STAGING,
    RAW_PLAYER_LOGS,
    TEAM_STAGING,
    VECTOR_SIZE,
    TableSpec,
)
from hoopmart.session import materialize

NOT_NULL_TESTS = {
    TEAM_STAGING: ("game_id", "team_id", "is_win"),
    PLAYER_STAGING: ("game_id", "player_id"),
}

# Each rule is a SQL condition that is true when a row is internally inconsistent.
CONSISTENCY_RULES = {
    "points": "pts != 2 * fgm + fg3m + ftm",
    "rebounds": "reb != oreb + dreb",
    "attempts": "fgm > fga or fg3m > fg3a or ftm > fta",
    "rate": "least(fg_pct, fg3_pct, ft_pct) < 0 or greatest(fg_pct, fg3_pct, ft_pct) > 1",
    "minutes": "min < 0",
}
RECONCILED_COLUMNS = {"points": "pts", "rebounds": "reb", "assists": "ast"}

# Scoring weight of each stat, in tenths of a fantasy point.
FANTASY_WEIGHTS_IN_TENTHS = {
    "points": 10,
    "rebounds": 12,
    "assists": 15,
    "steals": 30,
    "blocks": 30,
    "turnovers": -10,
}

# Rows that differ only in these columns are treated as duplicates.
_NON_CONTENT_COLUMNS = ("loaded_at", "embedded_at", "embedding")


def null_counts(staged_df: DataFrame, model: StagingModel) -> DataFrame:
    """Count the nulls in each column of a staging table and report its not-null test status."""
    tested_columns = ", ".join(map(repr, NOT_NULL_TESTS[model.table]))
    count_exprs = ", ".join(f"'{column}', count({column})" for column in model.columns)
    return (
        aggregate(staged_df, [], rows_checked="count(1)", counts=f"map({count_exprs})")
        .selectExpr("rows_checked", "explode(counts) as (column_name, filled)")
        .selectExpr(
            f"'{model.table.name}' as model",
            "column_name",
            "rows_checked",
            "rows_checked - filled as null_rows",
            f"case when column_name not in ({tested_columns}) then 'untested'"
            " when filled = rows_checked then 'pass' else 'fail' end as status",
        )
    )


def build_validation_rules(
    spec: TableSpec, vector_size: int = VECTOR_SIZE
) -> list[tuple[str, str, str]]:
    """Return a (column, rule, SQL violation condition) tuple for each constraint in ``spec``."""
    rules = []
    for field in spec.fields:
        if field.required:
            rules.append((field.name, "required", f"{field.name} is null"))
        if field.width:
            rules.append((field.name, "width", f"length({field.name}) > {field.width}"))
        if field.type.startswith("array"):
            rules.append(
                (
                    field.name,
                    "vector_size",
                    f"array_size({field.name}) != {vector_size}",
                )
            )
    return rules


def rule_violations(
    rows: DataFrame, spec: TableSpec, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Count the rows that violate each schema constraint, since Parquet enforces none of them."""
    count_exprs = ", ".join(
        f"struct('{column}' as column_name, '{rule}' as rule, count_if({condition}) as violations)"
        for column, rule, condition in build_validation_rules(spec, vector_size)
    )
    totals = aggregate(rows, [], rows_checked="count(1)", rules=f"array({count_exprs})")
    return totals.selectExpr(
        f"'{spec.name}' as table_name", "inline(rules)", "rows_checked"
    )


def find_staging_gaps(staged_df: DataFrame, raw_team_logs: DataFrame) -> DataFrame:
    """Count the missing and outdated rows in team staging per season.

    Incremental runs skip late-arriving data, so this shows which seasons need a backfill.
    """
    expected_df = stage_logs(raw_team_logs, TEAM_LOGS)
    return aggregate(
        with_merge_outcome(
            staged_df, expected_df, TEAM_STAGING.key, list(TEAM_LOGS.columns)
        ),
        ["season"],
        lines="count(1)",
        missing="count_if(outcome = 'inserted')",
        outdated="count_if(outcome = 'updated')",
    )


def find_duplicate_keys(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return duplicate primary keys with their row count and number of distinct ``versions``.

    The numeric column of each key is reported as ``id``.
    """
    string_keys = ("season_id", "game_id", "entity_type")

    def find_table_duplicates(spec: TableSpec, rows: DataFrame) -> DataFrame:
        content_columns = [
            column for column in spec.columns if column not in _NON_CONTENT_COLUMNS
        ]
        versions = aggregate(rows, content_columns, copies="count(1)")
        key_counts = aggregate(
            versions, spec.key, row_count="sum(copies)", versions="count(1)"
        )
        (id_column,) = (column for column in spec.key if column not in string_keys)
        return key_counts.filter("row_count > 1").selectExpr(
            f"'{spec.name}' as table_name",
            *(
                name if name in spec.key else f"string(null) as {name}"
                for name in string_keys
            ),
            f"{id_column} as id",
            "row_count",
            "versions",
        )

    return union_all(find_table_duplicates(spec, rows) for spec, rows in tables.items())


def find_orphan_rows(
    teams: DataFrame, raw_team_logs: DataFrame, raw_player_logs: DataFrame
) -> DataFrame:
    """Count, per team, rows with an unknown team and player rows with no matching team row."""
    join_key = ["game_id", "team_id"]
    known_teams = teams.selectExpr("id as team_id")
    team_games = (
        raw_team_logs.select(join_key).distinct().selectExpr("*", "1L as lines")
    )
    rosters = aggregate(
        deduplicate_logs(raw_player_logs, PLAYER_LOGS), join_key, lines="count(1)"
    )

    def count_by_team(rule: str, games: DataFrame) -> DataFrame:
        totals = aggregate(
            games,
            ["team_id"],
            orphan_rows="sum(lines)",
            games="count(1)",
            first_game_id="min(game_id)",
        )
        return totals.selectExpr(f"'{rule}' as rule", "*")

    team_counts = count_by_team("team_log_team", team_games).unionByName(
        count_by_team("player_log_team", rosters)
    )
    unmatched_df = count_by_team(
        "player_log_game", rosters.join(team_games, join_key, "left_anti")
    )
    return unmatched_df.unionByName(
        team_counts.join(known_teams, "team_id", "left_anti")
    )


def audit_loads(raw_team_logs: DataFrame, raw_player_logs: DataFrame) -> DataFrame:
    """Report each load's rows, new keys, high-water mark and keys a strict date filter skips."""

    def build_load_counts(raw_df: DataFrame, model: StagingModel) -> DataFrame:
        key = model.table.key
        versions = aggregate(
            raw_df, [*key, "loaded_at"], copies="count(1)", day=f"max({GAME_DATE})"
        )
        first_loads = aggregate(
            raw_df, key, debut="min(loaded_at)", day=f"min_by({GAME_DATE}, loaded_at)"
        )
        combined_df = versions.selectExpr(
            "loaded_at", "day", "copies", "1 as seen", "0 as new"
        ).unionByName(
            first_loads.selectExpr(
                "debut as loaded_at", "day", "0 as copies", "0 as seen", "1 as new"
            )
        )
        return combined_df.selectExpr(f"'{model.raw.name}' as table_name", "*")

    load_key = ["table_name", "loaded_at"]
    load_counts = _check_both_logs(build_load_counts, raw_team_logs, raw_player_logs)
    daily_counts = materialize(
        aggregate(
            load_counts,
            [*load_key, "day"],
            copies="sum(copies)",
            seen="sum(seen)",
            new="sum(new)",
        )
    )
    prior_loads_window = (
        "partition by table_name order by loaded_at"
        " rows between unbounded preceding and 1 preceding"
    )
    high_water_marks = aggregate(
        daily_counts, load_key, last_day="max(day)"
    ).selectExpr(*load_key, f"max(last_day) over ({prior_loads_window}) as mark")
    is_skipped = "mark is not null and (day is null or day <= mark)"
    return aggregate(
        daily_counts.join(high_water_marks, load_key),
        load_key,
        row_count="sum(copies)",
        line_count="sum(seen)",
        new_lines="sum(new)",
        mark="max(mark)",
        skipped_new=f"sum(if({is_skipped}, new, 0))",
        skipped_known=f"sum(if({is_skipped}, seen - new, 0))",
    )


def weekly_load_figures(raw_logs: DataFrame) -> DataFrame:
    """Compute volume and arrival delay metrics per load week. Supports batch and streaming."""
    delays = raw_logs.selectExpr(
        "trunc(date(loaded_at), 'week') as week_start",
        f"bigint(datediff(date(loaded_at), {GAME_DATE})) as delay",
    )
    return aggregate(
        delays,
        ["week_start"],
        row_count="count(1)",
        undated_rows="count_if(delay is null)",
        late_rows="count_if(delay > 1)",
        max_delay_days="max(delay)",
    )


def find_stat_corrections(raw_player_logs: DataFrame) -> DataFrame:
    """Return each player stat that a later load changed, with its old and new values.

    Keys that occur only once are filtered out at the scan. Duplicates are dropped before the
    shuffle, leaving at most one row per key and load.
    """
    key = list(RAW_PLAYER_LOGS.key)
    reloaded_df, _ = BloomFilter.of_repeats(raw_player_logs, key).split(raw_player_logs)
    stat_columns = RAW_PLAYER_LOGS.columns[RAW_PLAYER_LOGS.columns.index("min") :]
    value_exprs = ", ".join(f"double({column})" for column in stat_columns)
    window = f"over (partition by {', '.join(key)} order by loaded_at)"
    change_exprs = ", ".join(
        f"struct('{column}' as column_name, old[{i}] as old_value, new[{i}] as new_value)"
        for i, column in enumerate(stat_columns)
    )
    return (
        reloaded_df.select(*key, "loaded_at", *stat_columns)
        .dropDuplicates([*key, "loaded_at"])
        .selectExpr(*key, "loaded_at", f"array({value_exprs}) as new")
        .selectExpr(
            "*",
            f"lag(new) {window} as old",
            f"lag(loaded_at) {window} as previous_loaded_at",
        )
        .filter("old != new")
        .selectExpr("*", f"inline(array({change_exprs}))")
        .filter("not old_value <=> new_value")
        .select(
            *key,
            "loaded_at",
            "column_name",
            "previous_loaded_at",
            "old_value",
            "new_value",
        )
    )


def find_inconsistent_rows(
    raw_team_logs: DataFrame, raw_player_logs: DataFrame
) -> DataFrame:
    """Return one row per ``CONSISTENCY_RULES`` violation in the deduplicated logs."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', null)"
        for rule, condition in CONSISTENCY_RULES.items()
    )

    def find_violations(raw_df: DataFrame, model: StagingModel) -> DataFrame:
        # Validate before deduplicating so the shuffle carries rule results instead of stat columns.
        checked_df = raw_df.selectExpr("*", f"concat_ws(' ', {rule_exprs}) as rules")
        invalid_df = deduplicate_logs(checked_df, model).filter("rules != ''")
        return invalid_df.selectExpr(
            f"'{model.entity}' as entity_type",
            "game_id",
            f"{model.entity}_id as entity_id",
            "explode(split(rules, ' ')) as rule",
        )

    return _check_both_logs(find_violations, raw_team_logs, raw_player_logs)


def find_fantasy_score_mismatches(player_logs: DataFrame) -> DataFrame:
    """Return staged rows whose fantasy points differ from the score recomputed from their stats.

    The player mart averages the reported values, so mismatches carry over into it.
    """
    tenths_expr = " + ".join(
        f"{weight} * {stat}" for stat, weight in FANTASY_WEIGHTS_IN_TENTHS.items()
    )
    scored_df = player_logs.selectExpr(
        "game_id",
        "player_id",
        "fantasy_points",
        f"({tenths_expr}) / 10 as earned_points",
    )
    return scored_df.filter("abs(fantasy_points - earned_points) >= 0.05D")


def reconcile_box_scores(
    raw_team_logs: DataFrame, raw_player_logs: DataFrame
) -> DataFrame:
    """Reconcile each team's game totals with the sum of its players' stats."""
    join_key = ["game_id", "team_id"]
    team_totals = deduplicate_logs(raw_team_logs, TEAM_LOGS).selectExpr(
        *join_key,
        "true as has_team",
        *(f"{source} as team_{name}" for name, source in RECONCILED_COLUMNS.items()),
    )
    player_totals = aggregate(
        deduplicate_logs(raw_player_logs, PLAYER_LOGS).filter("team_id is not null"),
        join_key,
        squad="count(1)",
        **{
            f"player_{name}": f"sum({source})"
            for name, source in RECONCILED_COLUMNS.items()
        },
    )
    is_match = " and ".join(
        f"team_{name} = player_{name}" for name in RECONCILED_COLUMNS
    )
    return team_totals.join(player_totals, join_key, "full").selectExpr(
        *join_key,
        "coalesce(squad, 0) as players",
        *(
            f"{prefix}_{name}"
            for name in RECONCILED_COLUMNS
            for prefix in ("team", "player")
        ),
        "case when has_team is null then 'no_team_row' when squad is null then 'no_player_rows'"
        f" when {is_match} then 'ok' when not ({is_match}) then 'mismatch' else 'unknown' end as status",
    )


def find_name_conflicts(
    raw_team_logs: DataFrame, raw_player_logs: DataFrame
) -> DataFrame:
    """Find teams and players logged under multiple names, which splits their rows in the marts."""

    def select_names(raw_df: DataFrame, model: StagingModel) -> DataFrame:
        return deduplicate_logs(raw_df, model).selectExpr(
            f"'{model.entity}' as entity_type",
            f"{model.entity}_id as entity_id",
            f"{model.entity}_name as name",
        )

    entity_key = ["entity_type", "entity_id"]
    names = _check_both_logs(select_names, raw_team_logs, raw_player_logs)
    most_frequent = "min(if(name is null, null, struct(-uses as fewer, name)))"
    name_stats = aggregate(
        aggregate(names, [*entity_key, "name"], uses="count(1)"),
        entity_key,
        name_count="count(1)",
        usual_name=f"{most_frequent}.name",
        usual_rows=f"-{most_frequent}.fewer",
        other_rows=f"sum(uses) + {most_frequent}.fewer",
    )
    return name_stats.filter("name_count > 1")


def check_embedding_freshness(
    raw_team_logs: DataFrame, raw_player_logs: DataFrame, store: DataFrame
) -> DataFrame:
    """Classify each entity's embedding in the vector store as missing, orphaned, stale or fresh."""

    def select_load_times(raw_df: DataFrame, model: StagingModel) -> DataFrame:
        return raw_df.selectExpr(
            f"'{model.entity}' as entity_type",
            f"{model.entity}_id as entity_id",
            "loaded_at",
        )

    entity_key = ["entity_type", "entity_id"]
    events = _check_both_logs(
        select_load_times, raw_team_logs, raw_player_logs
    ).unionByName(store.select(*entity_key, "embedded_at"), allowMissingColumns=True)
    return aggregate(
        events,
        entity_key,
        last_loaded_at="max(loaded_at)",
        last_embedded_at="max(embedded_at)",
        stored_rows="count(embedded_at)",
    ).selectExpr(
        "*",
        "case when stored_rows = 0 then 'missing' when last_loaded_at is null then 'orphaned'"
        " when last_loaded_at > last_embedded_at then 'stale' else 'fresh' end as status",
    )


def _check_both_logs(
    check: Callable[[DataFrame, StagingModel], DataFrame],
    raw_team_logs: DataFrame,
    raw_player_logs: DataFrame,
) -> DataFrame:
    return check(raw_team_logs, TEAM_LOGS).unionByName(
        check(raw_player_logs, PLAYER_LOGS)
    )
