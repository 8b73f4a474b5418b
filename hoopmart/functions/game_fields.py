"""SQL expressions that derive dates, seasons and results from the feed's raw game fields."""

from __future__ import annotations

from datetime import UTC, datetime

SEASON_FIRST_MONTH = 10


def parse_iso_date(text: str) -> str:
    """Parse the first ten characters of ``text`` as a yyyy-MM-dd date; null if invalid."""
    pattern = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"if({text} rlike '{pattern}', try_cast(left({text}, 10) as date), null)"


def timestamp_literal(timestamp: datetime | None = None) -> str:
    """Return ``timestamp`` (default: now) as a UTC ``timestamp_ntz`` literal.

    Naive datetimes are treated as UTC.
    """
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"timestamp_ntz'{timestamp}'"


def season_label(season_id: str) -> str:
    """Convert ``22024`` to ``2024-25``; null unless four digits follow the game-type character."""
    year = f"substring({season_id}, 2, 4)"
    next_year = f"lpad(string((int({year}) + 1) % 100), 2, '0')"
    return f"if({year} rlike '^[0-9]{{4}}', concat({year}, '-', {next_year}), null)"


def season_year(game_date: str) -> str:
    """Return the start year of the season that contains ``game_date``."""
    return f"(year({game_date}) - if(month({game_date}) < {SEASON_FIRST_MONTH}, 1, 0))"


def win_flag(result: str) -> str:
    """Return true only if the result is exactly ``W``, so a null result counts as a loss."""
    return f"({result} <=> 'W')"


def home_or_away(matchup: str) -> str:
    """Return ``home`` if the matchup contains ``vs.``, otherwise ``away`` (including for null)."""
    return f"if(contains({matchup}, 'vs.'), 'home', 'away')"
