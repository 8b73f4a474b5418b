"""Test data builders. All names, responses and files are synthetic; many are deliberately invalid."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hoopmart import schemas
from hoopmart.schemas import (
    RAW_PLAYER_LOGS,
    RAW_TEAM_LOGS,
    RAW_TEAMS,
    VECTOR_SIZE,
    TableSpec,
)
from hoopmart.sources.feed import ENDPOINTS
from hoopmart.sources.inputs import input_schema

BASE_TIMESTAMP = datetime(2025, 1, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_EDGE_CASE_NAMES = [
    "Ana",
    "ANA",
    "Ana ",
    "Zoë",
    "Zoë",
    'Al "Ace", Jr.',
    "a\\b",
    "𝒳 🏀",
    "％{x}%s",
    "",
]
_BAD_DATES = [
    None,
    "TBD",
    "2024-02-30",
    "OCT 22, 2024",
    "2024-1-5",
    " 2024-10-22",
    "0000-00-00",
]
_BIG_ID = 2**62 + 1


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    audit_fields = (
        [schemas.LOADED_AT] if spec in (RAW_TEAM_LOGS, RAW_PLAYER_LOGS) else []
    )
    schema = pa.schema(
        {f.name: _ARROW_TYPES[f.type] for f in (*spec.fields, *audit_fields)}
    )
    return pa.Table.from_pylist(rows, schema)


def make_input_df(spark, spec: TableSpec, rows: list[dict]):
    """Build a DataFrame for an input table. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), input_schema(spec))


def write_tables(output_dir: Path, tables: dict[TableSpec, list[dict]]) -> Path:
    for spec, rows in tables.items():
        pq.write_table(
            make_arrow_table(spec, rows), output_dir / f"{spec.name}.parquet"
        )
    return output_dir


def make_team_log(
    game_id: str, team_id: int, game_date: str | None = "2024-11-01", **values
) -> dict:
    defaults = {
        "season_id": "22024",
        "team_name": f"Team {team_id}",
        "loaded_at": BASE_TIMESTAMP,
    }
    return (
        defaults
        | {"game_id": game_id, "team_id": team_id, "game_date": game_date}
        | values
    )


def make_player_log(
    game_id: str, player_id: int, game_date: str | None = "2024-11-01", **values
):
    defaults = {
        "player_name": f"P{player_id}",
        "team_id": 1,
        "min": 30.0,
        "loaded_at": BASE_TIMESTAMP,
    }
    return (
        defaults
        | {"game_id": game_id, "player_id": player_id, "game_date": game_date}
        | values
    )


def make_response(
    response_id: int, spec: TableSpec, body: str | list[dict] | None, **values
) -> dict:
    """Build a feed response record. ``body`` is either raw text or rows to serialize as JSON."""
    if isinstance(body, list):
        row_set = [[row.get(column) for column in spec.columns] for row in body]
        body = json.dumps(
            {"headers": [c.upper() for c in spec.columns], "rowSet": row_set}
        )
    request_params = {
        "endpoint": ENDPOINTS[spec],
        "season": "2025-26",
        "season_type": "Regular Season",
    }
    fetched_at = datetime(2026, 4, 1) + timedelta(minutes=response_id)
    return (
        request_params
        | {"response_id": response_id, "fetched_at": fetched_at, "body": body}
        | values
    )


def make_vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (VECTOR_SIZE - len(leading_values))]


def odd_tables(seed: int = 1) -> dict[TableSpec, list[dict]]:
    """Generate all input tables at small scale, with many nulls, ties, duplicates and bad values."""
    rng = random.Random(seed)
    teams = [
        {
            "id": id_,
            "full_name": "Club",
            "abbreviation": "C",
            "state": rng.choice([None, "N", "n"]),
        }
        for id_ in (1, 2, 3, 4, 99)
    ]
    team_logs, player_logs = _make_edge_case_logs(rng)
    raw_tables = {
        RAW_TEAMS: teams,
        RAW_TEAM_LOGS: team_logs,
        RAW_PLAYER_LOGS: player_logs,
    }
    landing_tables = {
        schemas.FEED_RESPONSES: _make_edge_case_responses(rng, raw_tables),
        schemas.STAGED_CSV_FILES: _make_edge_case_files(rng, raw_tables),
    }
    return raw_tables | landing_tables | _make_edge_case_vector_tables(rng)


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return default if rng.random() < 0.9 else rng.choice(edge_cases)


def _make_record_versions(
    rng: random.Random, spec: TableSpec, game_date: date, make_row
) -> list[dict]:
    """Generate versions of one record from different loads, including some exact duplicates."""
    rows = []
    for delay_days in rng.sample([-1, 1, 2, 9, 20, 400], rng.choice([1, 1, 1, 2, 3])):
        stats = {
            f.name: (
                rng.randint(0, 4)
                if f.type == "bigint"
                else rng.choice([0.25, 0.5005, 12.35])
            )
            for f in spec.fields
            if f.type != "string"
        }
        stats = {
            name: _maybe_edge_case(rng, value, None, 0, -1, 41)
            for name, value in stats.items()
        }
        shifted_date = game_date + timedelta(rng.choice([-300, -3, 3, 300]))
        row = stats | make_row()
        row["game_date"] = _maybe_edge_case(
            rng, f"{game_date}", f"{game_date}T00:00:00", f"{shifted_date}", *_BAD_DATES
        )
        row["wl"] = _maybe_edge_case(rng, rng.choice("WL"), None, "w")
        row["loaded_at"] = datetime(
            game_date.year, game_date.month, game_date.day
        ) + timedelta(delay_days)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_edge_case_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    team_logs, player_logs = [], []
    for game_number in range(260):
        game_id = rng.choice(["00", "0", "é", "\U0001f3c0", "Ａ"]) + str(game_number)
        year = rng.choice([1999, 2024, 2024, 2025, 2025])
        game_date = date(year + 1, 1, 1) + timedelta(rng.randrange(0, 30, 2))
        team_ids = rng.sample([1, *rng.sample([2, 3, 4, -5, _BIG_ID], 2)], 3)
        for side, team_id in enumerate(team_ids[: _maybe_edge_case(rng, 2, 1, 3)]):

            def make_common_fields() -> dict:
                matchup = _maybe_edge_case(
                    rng, "A @ B" if side else "A vs. B", None, "A vs B", "A vs. B"
                )
                abbreviation = _maybe_edge_case(rng, "AAA", None, "aaa")
                return {
                    "game_id": game_id,
                    "matchup": matchup,
                    "team_abbreviation": abbreviation,
                }

            def make_team_row() -> dict:
                season_id = _maybe_edge_case(
                    rng, f"2{year}", f"4{year}", "22023", "2TBD", "2２０２４", "2"
                )
                name = _maybe_edge_case(rng, f"Club {team_id}", None, *_EDGE_CASE_NAMES)
                return make_common_fields() | {
                    "team_id": team_id,
                    "season_id": season_id,
                    "team_name": name,
                }

            team_logs += _make_record_versions(
                rng, RAW_TEAM_LOGS, game_date, make_team_row
            )
            for player_id in {
                1 + side,
                *(100 * (side + 1) + rng.randrange(12) for _ in range(2)),
            }:

                def make_player_row() -> dict:
                    name = _maybe_edge_case(
                        rng,
                        f"P{player_id}",
                        None,
                        "two\nlines",
                        "a\r\nb\r",
                        *_EDGE_CASE_NAMES,
                    )
                    ids = {
                        "player_id": player_id,
                        "team_id": _maybe_edge_case(rng, team_id, None, 77),
                    }
                    return make_common_fields() | ids | {"player_name": name}

                player_logs += _make_record_versions(
                    rng, RAW_PLAYER_LOGS, game_date, make_player_row
                )
    return team_logs + team_logs[:1] * 200, player_logs + player_logs[:1] * 800


def _make_edge_case_responses(
    rng: random.Random, raw_tables: dict[TableSpec, list[dict]]
) -> list[dict]:
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        '{"message": "no"}',
        '{"headers": ["id"], "rowSet": [[1], [2',
        '{"headers": ["id", 1], "rowSet": []}',
        '{"headers": [null], "rowSet": []}',
        '{"headers": ["id"], "rowSet": [null]}',
        '{"headers": ["id"], "rowSet": [7]}',
        '{"headers": ["id"], "rowSet": []} and more',
        "{'headers': ['id'], 'rowSet': []}",
        '{"headers": ["id"]}',
    ]
    edge_case_values = [
        "",
        None,
        "12",
        12.0,
        "1e1",
        "+3",
        " 4",
        "4\n",
        7.5,
        "n/a",
        "NaN",
        "1e999",
        "x" * 101,
    ]
    responses = []
    for spec, rows in raw_tables.items():
        bodies = [
            *malformed_bodies,
            '{"headers": [], "rowSet": []}',
            '{"headers": [], "rowSet": [[]]}',
        ]
        for _ in range(40):
            headers = rng.sample(
                spec.columns, len(spec.columns) - _maybe_edge_case(rng, 0, 1)
            )
            headers += rng.choice(
                [[], ["VIDEO_AVAILABLE"], [" pts", headers[0].upper()]]
            )
            sampled_rows = [
                dict(row) for row in rng.choices(rows[:60], k=rng.randrange(5))
            ]
            for row in sampled_rows:
                row |= rng.choice([{}, {"game_date": "2027-01-01"}, {"game_id": "new"}])
            row_set = [[row.get(header) for header in headers] for row in sampled_rows]
            if row_set and rng.random() < 0.5:
                row_set[0][rng.randrange(len(headers))] = rng.choice(edge_case_values)
                row_set[-1] = _maybe_edge_case(
                    rng, row_set[-1], row_set[-1][1:], [*row_set[-1], 0]
                )
            headers = [rng.choice([str.upper, str.lower])(header) for header in headers]
            bodies.append(json.dumps({"rowSet": row_set, "headers": headers}))
        for body in bodies:
            request_params = {
                "season": rng.choice(
                    ["2025-26", "2025-26", "2021-22", "2019-20", "2021-2", None]
                ),
                "season_type": _maybe_edge_case(
                    rng, "Regular Season", "Playoffs", None
                ),
                "endpoint": _maybe_edge_case(rng, ENDPOINTS[spec], "Teams"),
            }
            responses.append(
                make_response(len(responses), spec, body, **request_params)
            )
    return responses


def _make_edge_case_files(
    rng: random.Random, raw_tables: dict[TableSpec, list[dict]]
) -> list[dict]:
    def format_csv_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return rng.choice(["", '""']) if value is None else str(value)

    edge_case_fields = [
        "12.0",
        '"3"',
        "7.5",
        " 1",
        "inf",
        'a"b',
        '"open',
        '"a"b',
        "a,b",
        '"a,""b"',
        "",
    ]
    files = []
    for spec, rows in raw_tables.items():
        for _ in range(40):
            csv_rows = [
                [format_csv_field(row.get(c)) for c in spec.columns]
                for row in rng.sample(rows, 3)
            ]
            if rng.random() < 0.6:
                rng.choice(csv_rows)[rng.randrange(len(spec.columns))] = rng.choice(
                    edge_case_fields
                )
            lines = [rng.choice(["HEADER", "", '"'])] + [
                ",".join(fields) for fields in csv_rows
            ]
            lines.insert(rng.randint(1, 4), _maybe_edge_case(rng, "", " "))
            csv_text = rng.choice(["\n", "\r\n"]).join(
                lines[: _maybe_edge_case(rng, 5, 1)]
            )
            target_table = _maybe_edge_case(rng, spec.name, spec.name.upper())
            files.append(
                {
                    "target_table": target_table,
                    "staged_at": BASE_TIMESTAMP,
                    "csv_text": csv_text,
                }
            )
    return [file | {"file_id": file_id} for file_id, file in enumerate(files)]


def _make_edge_case_vector_tables(rng: random.Random) -> dict[TableSpec, list[dict]]:
    invalid_vectors = [
        make_vector(),
        make_vector(1, math.nan),
        make_vector(1, math.inf),
        make_vector(1, None),
        [1.0],
        [],
    ]
    texts = [
        "",
        " ",
        "Ana scores",
        "ana scores",
        "Zoë 5",
        "Zoë 5",
        "x\n" * 80,
        "ПЯТЬ ² _",
    ]
    texts += [f"line {i}" for i in range(30)]

    def make_random_vector() -> list[float]:
        values = [rng.gauss(0, 1) for _ in range(6)]
        return _maybe_edge_case(
            rng,
            rng.choice([make_vector(1, 2), make_vector(*values), make_vector(*values)]),
            *invalid_vectors,
        )

    def make_entity() -> dict:
        return {
            "entity_type": _maybe_edge_case(
                rng, rng.choice(["team", "player"]), "Team"
            ),
            "entity_id": _maybe_edge_case(rng, rng.randrange(40), _BIG_ID),
            "entity_name": rng.choice([*_EDGE_CASE_NAMES, "A", "Ana Maria"]),
            "summary": rng.choice(texts),
            "embedded_at": BASE_TIMESTAMP - timedelta(rng.choice([0, 0, 400])),
        }

    def make_update(update_id: int) -> dict:
        invalid_elements = ["nan", "null", '"1"', "1e39", "01", ".5"]
        first_element = rng.choice(["0", "-3.4e-02", "1E+2", " 7 ", *invalid_elements])
        array_text = f"[{first_element}, {', '.join(['0.1'] * (VECTOR_SIZE - 1))}]"
        vector_text = rng.choice(
            [array_text] * 8
            + [f"\n{array_text} ", array_text[:-1], "[ ]", "[1]", "[1,]", ""]
        )
        row = make_entity() | {"update_id": update_id, "vector_text": vector_text}
        corrupt_column = rng.choice(
            ["entity_type", "entity_name", "summary", "vector_text"]
        )
        return row | _maybe_edge_case(
            rng,
            {},
            {corrupt_column: None},
            {corrupt_column: "🏀" * 2001},
            {"entity_id": None},
        )

    def make_question(question_id: int) -> dict:
        return {
            "question_id": question_id,
            "question": _maybe_edge_case(
                rng,
                " or\n".join(rng.sample(_EDGE_CASE_NAMES + texts, 3)),
                None,
                "",
                "P1 a",
            ),
            "top_k": rng.choice([None, None, 1, 3, 0, -1, 2**40]),
            "embedding": _maybe_edge_case(rng, make_random_vector(), None),
            "asked_at": BASE_TIMESTAMP + timedelta(question_id // 7),
        }

    cache_rows = [
        {"summary": text, "model_id": model_id, "embedding": make_random_vector()}
        for text in texts[::2] + ["unused"]
        for model_id in rng.sample(["embed-v1", "embed-v2", "EMBED-V2"], 2)
    ]
    store_rows = [
        make_entity() | {"embedding": make_random_vector()} for _ in range(150)
    ]
    update_rows = [make_update(i) for i in range(150)]
    pending_rows = [
        make_entity() | _maybe_edge_case(rng, {}, {"entity_name": None})
        for _ in range(150)
    ] + store_rows[:20]
    return {
        schemas.VECTOR_STORE: store_rows + store_rows[:10],
        schemas.VECTOR_CACHE: cache_rows + cache_rows[:10],
        schemas.VECTOR_UPDATES: update_rows + update_rows[:30],
        schemas.PENDING_SUMMARIES: [
            row | {"record_id": i} for i, row in enumerate(pending_rows)
        ],
        schemas.QUESTIONS: [make_question(i) for i in range(40)],
    }
