"""Table definitions: columns, length limits, keys and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

from hoopmart.functions.game_fields import season_year

VECTOR_SIZE = 64


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum string length, in code points."""

    name: str
    type: str
    comment: str
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``fields`` are the columns a source must provide; ``stamps`` are metadata columns added on load.
    Derived tables declare neither, because their schema comes from their query. ``part`` is the
    SQL partition expression; partitions can be read and overwritten individually.
    ``changed_together`` lists clustering columns, whose values tend to be close within one upsert.
    """

    layer: str
    name: str
    comment: str
    key: tuple[str, ...]
    fields: tuple[Field, ...] = ()
    stamps: tuple[Field, ...] = ()
    part: str = "'all'"
    changed_together: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return [field.name for field in (*self.fields, *self.stamps)]


def to_ddl(*fields: Field) -> str:
    """Return the Spark DDL schema string for ``fields``."""
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


LOADED_AT = Field(
    "loaded_at", "timestamp_ntz", "Stamp of the load that brought the row"
)
SOURCE_ID = Field("source_id", "bigint", "Feed response or CSV file that held the row")
SOURCE_ROW = Field("source_row", "bigint", "Position of the row in its source, from 1")
_LOAD_METADATA_FIELDS = (LOADED_AT, SOURCE_ID, SOURCE_ROW)

_GAME_ID = Field("game_id", "string", "The game, with leading zeros", 20, required=True)
_TEAM_ID = Field("team_id", "bigint", "The club, as listed in raw_teams.id")
_TEAM_ABBREVIATION = Field(
    "team_abbreviation", "string", "Short code of the club that day", 5
)
_POINTS = Field("pts", "bigint", "Points")
_PLUS_MINUS = Field("plus_minus", "double", "Point margin while on court")
_GAME_FIELDS = (
    Field("game_date", "string", "Day of the game, as the feed wrote it", 20),
    Field("matchup", "string", "AAA vs. BBB at home, AAA @ BBB away", 20),
    Field("wl", "string", "W for a win, L for a loss", 1),
    Field("min", "double", "Minutes on court"),
)
_BOX_SCORE = (
    Field("fgm", "bigint", "Made shots from the field"),
    Field("fga", "bigint", "Tried shots from the field"),
    Field("fg_pct", "double", "fgm over fga"),
    Field("fg3m", "bigint", "Made threes"),
    Field("fg3a", "bigint", "Tried threes"),
    Field("fg3_pct", "double", "fg3m over fg3a"),
    Field("ftm", "bigint", "Made free throws"),
    Field("fta", "bigint", "Tried free throws"),
    Field("ft_pct", "double", "ftm over fta"),
    Field("oreb", "bigint", "Rebounds on offence"),
    Field("dreb", "bigint", "Rebounds on defence"),
    Field("reb", "bigint", "All rebounds"),
    Field("ast", "bigint", "Assists"),
    Field("stl", "bigint", "Steals"),
    Field("blk", "bigint", "Blocked shots"),
    Field("tov", "bigint", "Turnovers"),
    Field("pf", "bigint", "Fouls"),
)

ENTITY_KEY = ("entity_type", "entity_id")
_ENTITY_FIELDS = (
    Field("entity_type", "string", "Either team or player", 20, required=True),
    Field("entity_id", "bigint", "Unique only within its entity_type", required=True),
    Field("entity_name", "string", "Name shown in answers", 100, required=True),
    Field("summary", "string", "The sentence behind the vector", 2000, required=True),
)
_EMBEDDING = Field(
    "embedding", "array<float>", "Output of the embedding model", required=True
)
_EMBEDDED_AT = Field(
    "embedded_at", "timestamp_ntz", "Time of embedding, in UTC", required=True
)

RAW_TEAMS = TableSpec(
    "raw",
    "raw_teams",
    "One row per club",
    key=("id",),
    fields=(
        Field("id", "bigint", "The club", required=True),
        Field("full_name", "string", "City and nickname", 100, required=True),
        Field(
            "abbreviation",
            "string",
            "Short code, which clubs may share",
            5,
            required=True,
        ),
        Field("nickname", "string", "Name without the city", 50),
        Field("city", "string", "Home city", 50),
        Field("state", "string", "Home state", 50),
        Field("year_founded", "bigint", "First year of the club"),
    ),
    stamps=_LOAD_METADATA_FIELDS,
)
RAW_TEAM_LOGS = TableSpec(
    "raw",
    "raw_team_game_logs",
    "One box-score line per team, game and load",
    key=("season_id", "team_id", "game_id"),
    fields=(
        Field(
            "season_id",
            "string",
            "Game-type digit and starting year",
            10,
            required=True,
        ),
        replace(_TEAM_ID, required=True),
        _TEAM_ABBREVIATION,
        Field("team_name", "string", "Name of the club that day", 100),
        _GAME_ID,
        *_GAME_FIELDS,
        *_BOX_SCORE,
        _POINTS,
        _PLUS_MINUS,
    ),
    stamps=_LOAD_METADATA_FIELDS,
)
RAW_PLAYER_LOGS = TableSpec(
    "raw",
    "raw_player_game_logs",
    "One box-score line per player, game and load",
    key=("game_id", "player_id"),
    fields=(
        _GAME_ID,
        Field("player_id", "bigint", "The player", required=True),
        Field("player_name", "string", "Name of the player that day", 100),
        _TEAM_ID,
        _TEAM_ABBREVIATION,
        *_GAME_FIELDS,
        _POINTS,
        *_BOX_SCORE,
        _PLUS_MINUS,
        Field("fantasy_pts", "double", "The line as the feed scores it"),
    ),
    stamps=_LOAD_METADATA_FIELDS,
)
RAW_TABLES = (RAW_TEAMS, RAW_TEAM_LOGS, RAW_PLAYER_LOGS)

VECTOR_STORE = TableSpec(
    "raw",
    "entity_embeddings",
    "The summary and vector of each team and player",
    key=ENTITY_KEY,
    fields=(*_ENTITY_FIELDS, _EMBEDDING, _EMBEDDED_AT),
)
VECTOR_CACHE = TableSpec(
    "raw",
    "embedding_cache",
    "Vectors already paid for, by model and exact text",
    key=("model_id", "summary"),
    fields=(
        Field("summary", "string", "The embedded text", required=True),
        Field("model_id", "string", "The model that made the vector", required=True),
        _EMBEDDING,
    ),
)
FEED_LEDGER = TableSpec(
    "raw",
    "feed_ledger",
    "What became of each streamed feed response",
    key=("response_id",),
)

FEED_RESPONSES = TableSpec(
    "landing",
    "feed_responses",
    "Replies of the statistics feed that wait to be loaded",
    key=("response_id",),
    fields=(
        Field("response_id", "bigint", "Higher for a later fetch", required=True),
        Field("endpoint", "string", "teams, team_logs or player_logs", required=True),
        Field("season", "string", "The season asked for, such as 2025-26"),
        Field("season_type", "string", "Regular Season or Playoffs"),
        Field(
            "fetched_at", "timestamp_ntz", "Time of the fetch, in UTC", required=True
        ),
        Field("body", "string", "JSON with headers and rowSet"),
    ),
)
STAGED_CSV_FILES = TableSpec(
    "landing",
    "staged_csv_files",
    "CSV files that wait for a bulk load",
    key=("file_id",),
    fields=(
        Field("file_id", "bigint", "The file", required=True),
        Field("target_table", "string", "Name of the raw table to fill", required=True),
        Field("staged_at", "timestamp_ntz", "Time of arrival, in UTC", required=True),
        Field("csv_text", "string", "The whole file", required=True),
    ),
)
PENDING_SUMMARIES = TableSpec(
    "landing",
    "pending_summaries",
    "Entity records queued for embedding",
    key=("record_id",),
    fields=(
        Field("record_id", "bigint", "Supersedes lower ones", required=True),
        *_ENTITY_FIELDS,
    ),
)
VECTOR_UPDATES = TableSpec(
    "landing",
    "embedding_updates",
    "Embedded records that wait to be merged into the vector store",
    key=("update_id",),
    fields=(
        Field("update_id", "bigint", "Rows with the same id are copies", required=True),
        *_ENTITY_FIELDS,
        Field(
            "vector_text",
            "string",
            "The vector as a list in square brackets",
            required=True,
        ),
        _EMBEDDED_AT,
    ),
)
QUESTIONS = TableSpec(
    "landing",
    "questions",
    "Questions that users asked",
    key=("question_id",),
    fields=(
        Field("question_id", "bigint", "The question", required=True),
        Field("question", "string", "Its text"),
        Field("top_k", "bigint", "Hits wanted, or null for the default"),
        replace(_EMBEDDING, required=False),
        Field("asked_at", "timestamp_ntz", "Time of asking, in UTC", required=True),
    ),
)

TEAM_STAGING = TableSpec(
    "staging",
    "stg_team_game_logs",
    "The latest typed line of each team in each game",
    key=("game_id", "team_id"),
    part="season",
    changed_together=("game_date",),
)
PLAYER_STAGING = TableSpec(
    "staging",
    "stg_player_game_logs",
    "The latest typed line of each player in each game",
    key=("game_id", "player_id"),
    part=season_year("game_date"),
    changed_together=("game_date",),
)

TEAM_MART = TableSpec(
    "marts",
    "mart_team_season_stats",
    "Record, averages and ranks of each team in each season",
    key=("team_id", "team_abbreviation", "team_name", "season"),
    part="season",
)
PLAYER_MART = TableSpec(
    "marts",
    "mart_player_season_stats",
    "Averages, shooting and ranks of each player with each team",
    key=("player_id", "player_name", "team_id", "team_abbreviation"),
)
ROLLING_FORM_MART = TableSpec(
    "marts",
    "mart_rolling_team_form",
    "Form of each team after every game",
    key=("team_id", "game_id"),
    part="season",
)
CURRENT_FORM_MART = TableSpec(
    "marts",
    "mart_current_team_form",
    "Form of each team after its latest game of each season",
    key=("team_id", "season"),
    part="season",
)
GAME_RESULTS_MART = TableSpec(
    "marts",
    "mart_game_results",
    "Both sides of each complete game",
    key=("game_id",),
    part="season",
    changed_together=("game_date",),
)
STREAMED_VECTORS = TableSpec(
    "marts",
    "streamed_embeddings",
    "The vector of the latest queued record of each entity",
    key=ENTITY_KEY,
)
WEEKLY_LOADS_MART = TableSpec(
    "marts",
    "mart_weekly_loads",
    "Volume and lateness of the feed per week",
    key=("week_start",),
)
REJECTED_RECORDS = TableSpec(
    "raw",
    "rejected_records",
    "Queued records that break a rule of the store",
    key=("record_id",),
)
INDEXED_ENTITIES = TableSpec(
    "marts",
    "indexed_entities",
    "Each entity of a search index, with its vector and cell",
    key=ENTITY_KEY,
    changed_together=("scope", "parent"),
)
ANSWER_LOG = TableSpec(
    "marts", "answer_log", "Every streamed answer", key=("question_id",)
)

STORED_TABLES = (
    *RAW_TABLES,
    VECTOR_STORE,
    VECTOR_CACHE,
    FEED_LEDGER,
    REJECTED_RECORDS,
    TEAM_STAGING,
    PLAYER_STAGING,
    TEAM_MART,
    PLAYER_MART,
    ROLLING_FORM_MART,
    CURRENT_FORM_MART,
    GAME_RESULTS_MART,
    STREAMED_VECTORS,
    WEEKLY_LOADS_MART,
    ANSWER_LOG,
)
