"""Staging layer: deduplicate raw box-score rows to the latest version, then cast and rename."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, when

from hoopmart.functions.game_fields import (
    home_or_away,
    parse_iso_date,
    season_label,
    timestamp_literal,
    win_flag,
)
from hoopmart.operators.keys import aggregate, top_n_per_key
from hoopmart.operators.sieve import BloomFilter
from hoopmart.schemas import (
    PLAYER_STAGING,
    RAW_PLAYER_LOGS,
    RAW_TEAM_LOGS,
    TEAM_STAGING,
    TableSpec,
)

GAME_DATE = parse_iso_date("game_date")
LATEST_SOURCE_ORDER = "source_id desc, source_row desc"


@dataclass(frozen=True, eq=False)
class StagingModel:
    """Mapping from the ``raw`` logs of an ``entity`` type to the ``columns`` of a staging table."""

    entity: str
    raw: TableSpec
    table: TableSpec
    columns: Mapping[str, str]

    @property
    def select_list(self) -> list[str]:
        """Select expressions, including ``loaded_at`` so a merge can pick the newer version."""
        return [
            *(f"{source} as {name}" for name, source in self.columns.items()),
            "loaded_at",
        ]


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


_COMMON_COLUMNS = {
    "game_date": GAME_DATE,
    "matchup": "matchup",
    "is_win": win_flag("wl"),
    "minutes": "double(min)",
    "points": "bigint(pts)",
    "fgm": "bigint(fgm)",
    "fga": "bigint(fga)",
    "fg_pct": "double(fg_pct)",
    "fg3m": "bigint(fg3m)",
    "fg3a": "bigint(fg3a)",
    "fg3_pct": "double(fg3_pct)",
    "ftm": "bigint(ftm)",
    "fta": "bigint(fta)",
    "ft_pct": "double(ft_pct)",
    "offensive_rebounds": "bigint(oreb)",
    "defensive_rebounds": "bigint(dreb)",
    "rebounds": "bigint(reb)",
    "assists": "bigint(ast)",
    "steals": "bigint(stl)",
    "blocks": "bigint(blk)",
    "turnovers": "bigint(tov)",
    "personal_fouls": "bigint(pf)",
    "plus_minus": "double(plus_minus)",
}

TEAM_LOGS = StagingModel(
    "team",
    RAW_TEAM_LOGS,
    TEAM_STAGING,
    {
        **_passthrough_columns(
            "game_id", "team_id", "team_abbreviation", "team_name", "season_id"
        ),
        "season": season_label("season_id"),
        **_COMMON_COLUMNS,
        "home_away": home_or_away("matchup"),
    },
)
PLAYER_LOGS = StagingModel(
    "player",
    RAW_PLAYER_LOGS,
    PLAYER_STAGING,
    {
        **_passthrough_columns(
            "game_id", "player_id", "player_name", "team_id", "team_abbreviation"
        ),
        **_COMMON_COLUMNS,
        "fantasy_points": "double(fantasy_pts)",
    },
)
STAGING_MODELS = (TEAM_LOGS, PLAYER_LOGS)


def deduplicate_logs(
    raw_df: DataFrame, model: StagingModel, tiebreaker: str | None = None
) -> DataFrame:
    """Return the most recently loaded raw row for each game and entity.

    Ties within a load go to rows matching the ``tiebreaker`` condition, then to the latest source.
    Keys that occur only once bypass the sort and shuffle.
    """
    key = model.table.key
    order_by = version_order(raw_df.columns, tiebreaker)
    duplicates_df, unique_df = BloomFilter.of_repeats(raw_df, key).split(raw_df)
    return unique_df.unionByName(top_n_per_key(duplicates_df, key, order_by))


def version_order(raw_columns: list[str], tiebreaker: str | None = None) -> str:
    """Build the SQL sort order that ranks the latest version of a row first."""
    sort_exprs = ["loaded_at desc"]
    if tiebreaker:
        sort_exprs.append(f"{tiebreaker} desc")
    if "source_id" in raw_columns:
        sort_exprs.append(LATEST_SOURCE_ORDER)
    return ", ".join(sort_exprs)


def stage_logs(raw_df: DataFrame, model: StagingModel) -> DataFrame:
    """Deduplicate raw logs into the staging schema. Rows without a date or minutes are kept."""
    return deduplicate_logs(raw_df, model).selectExpr(*model.select_list)


def stage_logs_after(
    raw_df: DataFrame, model: StagingModel, cutoff_date: date
) -> DataFrame:
    """Return the rows of :func:`stage_logs` dated strictly after ``cutoff_date``.

    Loads before the first one containing such a date cannot affect the result, so they are neither
    fully read nor shuffled. ISO dates sort lexicographically, so finding that load does not require
    parsing older dates.
    """
    is_new = f"{GAME_DATE} > date'{cutoff_date}'"
    recent_df = _filter_from_first_matching_load(
        raw_df, f"game_date > '{cutoff_date}' and {is_new}"
    )
    return (
        deduplicate_logs(recent_df, model, is_new)
        .filter(is_new)
        .selectExpr(*model.select_list)
    )


def high_water_mark(staged_df: DataFrame) -> DataFrame:
    """Return one row whose ``mark`` is the latest staged game date, or null if there is none."""
    return staged_df.selectExpr("max(game_date) as mark")


def _filter_from_first_matching_load(raw_df: DataFrame, condition: str) -> DataFrame:
    """Return the first load with a row matching ``condition``, plus all later loads.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so each use of the result would
    scan the full history. To avoid that, this also collects each file's latest load time and prunes
    files that contain only older loads.
    """
    load_bounds = {
        "first": f"min(if({condition}, loaded_at, null))",
        "last": "max(loaded_at)",
    }
    file_stats = aggregate(_with_file_path(raw_df), ["path"], **load_bounds).collect()
    first_load = min((row.first for row in file_stats if row.first), default=None)
    if not first_load:
        return raw_df.filter("false")
    recent_paths = [
        row.path for row in file_stats if row.last and row.last >= first_load
    ]
    if None not in recent_paths:
        raw_df = raw_df.filter(
            raw_df.metadataColumn("_metadata").file_path.isin(recent_paths)
        )
    return raw_df.filter(f"loaded_at >= {timestamp_literal(first_load)}")


def _with_file_path(df: DataFrame) -> DataFrame:
    """Add each row's source file ``path``, or null if it does not come directly from a scan."""
    try:
        path = df.metadataColumn("_metadata").file_path
        return df.withColumn("path", when(input_file_name() != "", path))
    except AnalysisException:
        return df.selectExpr("*", "string(null) as path")
