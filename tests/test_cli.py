"""Test the CLI end to end, from feed ingestion to question answering."""

from hoopmart.cli import main


def test_cli_end_to_end(warehouse, data_root, tmp_path, capsys):
    def run_cli(*args) -> str:
        main(["--warehouse", warehouse.root, "--name", warehouse.name, *map(str, args)])
        return capsys.readouterr().out

    responses_path = data_root / "sf0.01" / "feed_responses.parquet"
    assert "mart_player_season_stats" in run_cli("nightly", responses_path)
    assert "2024-25" in run_cli("backfill", responses_path, "--first", "2024-25")
    run_cli("compact")
    assert "mart_team_season_stats" in run_cli(
        "run-models", "--view", "mart_team_season_stats"
    )
    assert run_cli("data-tests").count("pass") == 5
    assert "'unchanged': 0" in run_cli("refresh-embeddings")
    assert "'changed': 0" in run_cli("refresh-embeddings")
    answer = run_cli("ask", "Who has the best record and home win rate?", "--top-k", 2)
    assert answer.count("similarity=") == 2 and "Closest match:" in answer

    run_cli("build-index", tmp_path / "index")
    updates_path = data_root / "sf0.01" / "embedding_updates.parquet"
    assert "|updated" in run_cli("refresh-index", tmp_path / "index", updates_path)

    run_cli("export-csv", "raw_teams", tmp_path / "out")
    load_output = run_cli("load-csv", "raw_teams", tmp_path / "out")
    assert "|loaded|" in load_output and "aborted" not in load_output
    (tmp_path / "bad").mkdir()
    for i in range(120):
        # Deliberately malformed: the row has too few columns.
        (tmp_path / "bad" / f"{i}.csv").write_text("H\ntoo,short\n")
    assert (
        run_cli("load-csv", "raw_teams", tmp_path / "bad").count(".csv: 1 bad") == 120
    )
    assert "/raw_teams/" in run_cli("unused-folders")
