"""Test loading from the feed, CSV files and DataFrames."""

import gzip
import json
from pathlib import Path

import pytest

from hoopmart.jobs import load
from hoopmart.queries import ingest
from hoopmart.schemas import (
    FEED_RESPONSES,
    RAW_PLAYER_LOGS,
    RAW_TEAM_LOGS,
    RAW_TEAMS,
    TEAM_STAGING,
)
from hoopmart.session import create_small_df
from hoopmart.sources import csv_files, documents, feed
from hoopmart.sources.inputs import read_input
from tests.compare import assert_same_rows, to_sorted_rows
from tests.made_up import make_input_df, make_response, make_team_log, write_tables

SAMPLE_TEAM = {"id": 1, "full_name": "Aces", "abbreviation": "ACE"}


def make_responses_df(spark, *responses):
    return make_input_df(spark, FEED_RESPONSES, list(responses))


def test_header_matching_ignores_case_and_order_and_uses_first_duplicate(spark):
    headers = ["Abbreviation", "EXTRA", "ID", "full_name", "id", "year_founded", "city"]
    body = json.dumps(
        {"headers": headers, "rowSet": [["ACE", 0, "7", " Aces", 8, 1950.0, ""]]}
    )
    df = feed.extract_responses(
        make_responses_df(spark, make_response(1, RAW_TEAMS, body)), RAW_TEAMS
    ).rows
    assert to_sorted_rows(df.select(RAW_TEAMS.columns)) == [
        (7, " Aces", "ACE", None, None, None, 1950)
    ]


@pytest.mark.parametrize("quote", ["", '"'], ids=["unquoted", "quoted"])
def test_cells_are_parsed_from_raw_json_text(spark, quote):
    cases = {
        ("9007199254740993.0", "22400001.0", "1.50"): [
            (9007199254740993, "22400001.0", "1.50")
        ],
        ("12.00000000000000001", "1", "1"): [],
        ("1.2E+1", "-0", "1e5"): [(12, "-0", "1e5")],
    }
    for cells, expected in cases.items():
        row = " , ".join(f"{quote}{cell}{quote}" for cell in cells)
        body = (
            '{"took": 0.25, "headers": ["note", "id", "full_name", "abbreviation"],'
            f' "rowSet": [["a \\" 1.50, b", {row}]]}}'
        )
        df = feed.extract_responses(
            make_responses_df(spark, make_response(1, RAW_TEAMS, body)), RAW_TEAMS
        ).rows
        assert to_sorted_rows(df.select("id", "full_name", "abbreviation")) == expected


def test_body_must_be_single_json_object_with_string_headers(spark):
    valid_body = '{"headers": ["id"], "rowSet": []}'
    # Deliberately malformed response bodies.
    malformed_bodies = [
        valid_body + '],"x":[1',
        valid_body + ',{"seal": "x"}]',
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        '{"headers": ["id", 1.5], "rowSet": []}',
        '{"headers": ["id"], "rowSet": [], 1.5: 2}',
        '{"headers": ["id"], "rowSet": [[01.5]]}',
        '{"headers": ["id"], "rowSet": [7, [1]]}',
    ]
    responses = [
        make_response(n, RAW_TEAMS, body)
        for n, body in enumerate([*malformed_bodies, valid_body])
    ]
    violations_df = feed.count_schema_violations(
        make_responses_df(spark, *responses)
    ).select("response_id", "rule")
    assert to_sorted_rows(violations_df) == [
        (n, "unreadable") for n in range(len(malformed_bodies))
    ]


def test_invalid_row_rejects_response_and_reports_violations(spark):
    invalid_team = SAMPLE_TEAM | {
        "id": None,
        "abbreviation": "TOOLONG",
        "year_founded": 7.5,
    }
    responses_df = make_responses_df(
        spark,
        make_response(1, RAW_TEAMS, [SAMPLE_TEAM, invalid_team, invalid_team]),
        make_response(2, RAW_TEAMS, [SAMPLE_TEAM]),
    )
    assert to_sorted_rows(
        feed.extract_responses(responses_df, RAW_TEAMS).rows.select("source_id")
    ) == [(2,)]
    assert to_sorted_rows(
        feed.count_schema_violations(responses_df).drop("endpoint")
    ) == [
        (1, "required", "id", 2),
        (1, "type", "year_founded", 2),
        (1, "width", "abbreviation", 2),
    ]


def test_splitting_large_responses_does_not_change_extracted_rows(
    spark, odd_tables, monkeypatch
):
    responses_df = read_input(spark, odd_tables, FEED_RESPONSES)
    expected_df = feed.extract_responses(responses_df, RAW_PLAYER_LOGS).rows
    monkeypatch.setattr(documents, "LONG_DOCUMENT_BYTES", 500)
    assert_same_rows(
        feed.extract_responses(responses_df, RAW_PLAYER_LOGS).rows, expected_df
    )


def test_load_season_overwrites_previous_load_and_is_idempotent(spark, warehouse):
    responses_df = make_responses_df(
        spark,
        make_response(
            1, RAW_TEAM_LOGS, [make_team_log("old", 1, pts=1)], season="2024-25"
        ),
        make_response(2, RAW_TEAM_LOGS, [make_team_log("g", 1, pts=2)]),
        make_response(
            3,
            RAW_TEAM_LOGS,
            [make_team_log("g", 1, pts=3), make_team_log("g", 1, pts=4)],
        ),
        make_response(4, RAW_TEAM_LOGS, [make_team_log("g", 1, pts="n/a")]),
        make_response(
            5, RAW_TEAM_LOGS, [make_team_log("g", 1, pts=6)], season_type="Playoffs"
        ),
    )
    load.load_season(warehouse, responses_df, "2024-25")
    assert to_sorted_rows(warehouse.read(RAW_TEAM_LOGS).select("game_id")) == [("old",)]
    report_df = load.load_season(warehouse, responses_df)
    assert ("raw_team_game_logs", 3, 1, 1, 4) in to_sorted_rows(report_df)
    first_load_df = warehouse.read(RAW_TEAM_LOGS)
    load.load_season(warehouse, responses_df)
    assert_same_rows(warehouse.read(RAW_TEAM_LOGS), first_load_df)


def test_table_is_unchanged_when_no_response_is_accepted(spark, warehouse):
    load.load_season(
        warehouse, make_responses_df(spark, make_response(1, RAW_TEAMS, [SAMPLE_TEAM]))
    )
    report_df = load.load_season(
        warehouse, make_responses_df(spark, make_response(2, RAW_TEAMS, "<html>"))
    )
    assert ("raw_teams", 1, 1, 1, None) in to_sorted_rows(report_df)
    load.load_season(
        warehouse, make_responses_df(spark, make_response(3, RAW_TEAMS, []))
    )
    assert warehouse.read(RAW_TEAMS).isEmpty()


def test_repeated_backfill_writes_nothing(spark, warehouse):
    def run_backfill(points: int) -> list[tuple]:
        logs = [make_team_log("a", 1, pts=points), make_team_log("b", 1)]
        responses_df = make_responses_df(spark, make_response(1, RAW_TEAM_LOGS, logs))
        report_df = load.backfill_seasons(warehouse, responses_df, "2025-26", "2025-26")
        return to_sorted_rows(
            report_df.filter(f"model = '{TEAM_STAGING.name}'").drop("model", "season")
        )

    assert run_backfill(points=90) == [(2, 0, 0)]
    assert run_backfill(points=91) == [(0, 1, 1)]
    version = warehouse.table(TEAM_STAGING).edition()
    assert run_backfill(points=91) == [(0, 0, 2)]
    assert warehouse.table(TEAM_STAGING).edition() == version


def test_season_range():
    assert feed.season_range("1998-99", "2000-01") == ["1998-99", "1999-00", "2000-01"]
    for first, last in [
        ("2021-22", "2020-21"),
        ("2020", "2021-22"),
        ("2020-22", "2021-22"),
    ]:
        with pytest.raises(ValueError):
            feed.season_range(first, last)


def test_csv_folder_load_is_atomic_per_file(spark, warehouse, tmp_path):
    (tmp_path / "good.csv.gz").write_bytes(
        gzip.compress(b'H\r\n\r\n1,"A, ""B""",\\,"",,,1950.0')
    )
    # Deliberately malformed: the last line has an unterminated quote.
    (tmp_path / "bad.csv").write_text('H\n2,A,B,,,,\n3,"A,B,,,,\n')
    (tmp_path / "no rows.csv").write_text("H\n")
    report_df = load.load_csv_folder(warehouse, RAW_TEAMS, str(tmp_path))
    assert to_sorted_rows(report_df.drop("file_id", "target_table", "file_path")) == [
        ("aborted", 2, 1, 3, 0),
        ("loaded", 0, 0, None, 0),
        ("loaded", 1, 0, None, 1),
    ]
    expected = [(1, 'A, "B"', "\\", None, None, None, 1950)]
    assert (
        to_sorted_rows(warehouse.read(RAW_TEAMS).select(RAW_TEAMS.columns)) == expected
    )

    load.load_csv_folder(warehouse, RAW_TEAMS, str(tmp_path / "bad.csv"))
    assert (
        to_sorted_rows(warehouse.read(RAW_TEAMS).select(RAW_TEAMS.columns)) == expected
    )


def test_csv_export_round_trip_is_lossless(spark, warehouse, tmp_path):
    edge_cases = [
        " a ",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "﻿",
        "null",
        "\0",
    ]
    names = edge_cases + [left + right for left in edge_cases for right in edge_cases]
    teams_df = make_input_df(
        spark,
        RAW_TEAMS,
        [SAMPLE_TEAM | {"id": i, "city": n} for i, n in enumerate(names)],
    )
    csv_files.export_csv(teams_df.limit(3), RAW_TEAMS, str(tmp_path))
    export_dir = csv_files.export_csv(teams_df, RAW_TEAMS, str(tmp_path))
    load.load_csv_folder(warehouse, RAW_TEAMS, str(tmp_path))
    assert_same_rows(warehouse.read(RAW_TEAMS).select(RAW_TEAMS.columns), teams_df)
    assert_same_rows(csv_files.read_export(spark, RAW_TEAMS, str(tmp_path)), teams_df)
    files = list(Path(export_dir).glob("*.csv.gz"))
    assert files and all(
        gzip.decompress(f.read_bytes()).startswith(b'"ID","FULL_') for f in files
    )


def test_read_export_uses_latest_complete_export(spark, tmp_path):
    for team_id in (1, 2):
        teams_df = make_input_df(spark, RAW_TEAMS, [SAMPLE_TEAM | {"id": team_id}])
        csv_files.export_csv(teams_df, RAW_TEAMS, str(tmp_path))
    (tmp_path / "export-000003").mkdir()
    assert to_sorted_rows(
        csv_files.read_export(spark, RAW_TEAMS, str(tmp_path)).select("id")
    ) == [(2,)]


def test_load_dataframe_matches_columns_by_name_and_validates_before_writing(
    spark, warehouse
):
    schema = "ABBREVIATION string, VIDEO_AVAILABLE int, Id double, FULL_NAME string"
    valid_df = create_small_df(spark, [("A", 1, 7, "B")], schema)
    assert load.load_dataframe(warehouse, RAW_TEAMS, valid_df) == 1
    with pytest.raises(
        load.InvalidRowsError, match=r"full_name: required \(1\), id: type \(1\)"
    ):
        load.load_dataframe(
            warehouse, RAW_TEAMS, create_small_df(spark, [("A", 1, 7.5, None)], schema)
        )
    stored_df = warehouse.read(RAW_TEAMS).select(RAW_TEAMS.columns)
    assert to_sorted_rows(stored_df) == [(7, "B", "A", None, None, None, None)]


def test_truncate_reload_reports_row_counts_and_validation_errors(spark, tmp_path):
    logs = [
        make_team_log("a", 1, fg_pct=float("nan")),
        make_team_log("b", 1, wl="WON"),
        make_team_log("c", 1),
    ]
    write_tables(
        tmp_path,
        {
            RAW_TEAMS: [SAMPLE_TEAM, SAMPLE_TEAM],
            RAW_TEAM_LOGS: logs,
            RAW_PLAYER_LOGS: [],
        },
    )
    expected_error = (
        "raw_team_game_logs was left as it was: fg_pct: type (1), wl: width (1)"
    )
    assert to_sorted_rows(ingest.truncate_reload(spark, str(tmp_path))) == [
        ("raw_player_game_logs", 0, None),
        ("raw_team_game_logs", 0, expected_error),
        ("raw_teams", 2, None),
    ]
