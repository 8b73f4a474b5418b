"""The chat template: markers that delimit each turn, and escaping to prevent marker injection.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Who won?[/INST][ANSWER]The Owls.</s>

Any other role is formatted as ``[ROLE]name[/ROLE]text[/TURN]``. In role names and text, backslashes
are doubled, and a backslash is inserted after the first character of any literal marker.
"""

from __future__ import annotations

import re

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
MARKERS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    return _MARKER_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_turn_parts(role: str, text: str) -> list[str]:
    """Format a turn as markers and escaped strings, ending with its text and closing marker."""
    if role in ROLE_MARKERS:
        opening, closing = ROLE_MARKERS[role]
        return [opening, escape(text), closing]
    role_prefix, opening, closing = OTHER_MARKERS
    return [role_prefix, escape(role), opening, escape(text), closing]


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one ``(role, text)`` pair per turn."""
    parts = _MARKER_PATTERN.split(window_text)
    turns = []
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER[marker], unescape(after)))
        elif marker == OTHER_MARKERS[1]:
            turns.append((unescape(before), unescape(after)))
    return turns
