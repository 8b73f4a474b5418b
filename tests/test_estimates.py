"""Test ratings, forecasts, sketches and archetypes against exact results or held-out games."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import expr

from hoopmart.operators.ridge import solve_ridge
from hoopmart.plans import forecasts, ratings
from hoopmart.queries import players, teams
from hoopmart.queries.common import CURRENT_SEASON_START, player_logs
from hoopmart.queries.common_sql import STAGED_PLAYER_LOGS
from hoopmart.queries.teams_sql import GAME_RESULTS
from hoopmart.session import create_small_df
from tests.compare import assert_valid_clustering, assert_same_rows, run_duckdb

DECIDED_GAMES_SQL = f"""from ({GAME_RESULTS})
    where season is not null and game_date is not null and margin != 0"""
DATED_PLAYER_LOGS_SQL = f"""(select *, year(game_date) - (month(game_date) < 10)::int as season_year
    from {STAGED_PLAYER_LOGS} where minutes > 0 and game_date is not null)"""
IS_HELD_OUT = f"game_date >= date '{CURRENT_SEASON_START}'"


def test_elo_ratings_match_sequential_reference(spark, any_tables):
    games = run_duckdb(
        any_tables, f"{DECIDED_GAMES_SQL} order by season, game_date"
    ).to_pylist()
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    played = Counter()
    for (season, _), daily_games in groupby(
        games, lambda game: (game["season"], game["game_date"])
    ):
        residuals = defaultdict(list)
        for game in daily_games:
            home = (season, game["home_team_id"])
            away = (season, game["away_team_id"])
            for team, opponent, margin in (
                (home, away, game["margin"]),
                (away, home, -game["margin"]),
            ):
                expected = 1 / (1 + 10 ** ((rating[opponent] - rating[team]) / 400))
                residuals[team].append((margin > 0) - expected)
        for team, values in residuals.items():
            rating[team] += 20 * np.mean(values)
            peak[team] = max(peak[team], rating[team])
            played[team] += len(values)

    rows = teams.elo_ratings(spark, str(any_tables)).collect()
    assert sorted(row[:2] for row in rows) == sorted(played)
    for row in rows:
        assert row[2:] == pytest.approx(
            (played[row[:2]], rating[row[:2]], peak[row[:2]]), abs=1e-9
        )


def test_elo_ratings_unchanged_without_broadcast_joins(spark, odd_tables, settings):
    results_df = teams.game_results(spark, str(odd_tables))
    expected = ratings.elo_ratings(results_df).toArrow()
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(ratings.elo_ratings(results_df), expected)


def test_sharding_skewed_teams_does_not_change_adjusted_ratings(spark, odd_tables):
    results_df = teams.game_results(spark, str(odd_tables))
    sharded_df = ratings.adjusted_net_rating(results_df, passes=3, shard_size=2)
    assert_same_rows(sharded_df, ratings.adjusted_net_rating(results_df, passes=3))


def test_adjusted_plus_minus_approximates_exact_solution(spark, any_tables):
    logs = run_duckdb(
        any_tables,
        f"""select game_id, player_id, margin, minutes, if(team_id = home_team_id, 1, -1) as side
        from ({GAME_RESULTS}) join {STAGED_PLAYER_LOGS} using (game_id)
        where margin is not null and minutes > 0 and team_id in (home_team_id, away_team_id)""",
    ).to_pandas()
    game_ids, game_idx = np.unique(logs.game_id, return_inverse=True)
    player_ids, player_idx, counts = np.unique(
        logs.player_id, return_inverse=True, return_counts=True
    )
    weights = np.zeros((len(game_ids), len(player_ids)))
    margins = np.zeros(len(game_ids))
    weights[game_idx, player_idx] = logs.side * logs.minutes / 48
    margins[game_idx] = logs.margin
    exact = np.linalg.solve(
        weights.T @ weights + 10 * np.eye(len(player_ids)), weights.T @ margins
    )

    actual = (
        players.adjusted_plus_minus(spark, str(any_tables))
        .orderBy("player_id")
        .toPandas()
    )
    assert (list(actual.player_id), list(actual.games)) == (
        list(player_ids),
        list(counts),
    )
    assert list(actual.total_minutes) == pytest.approx(
        list(np.bincount(player_idx, logs.minutes))
    )
    assert list(actual.rating) == pytest.approx(list(exact), abs=0.01)


def test_ridge_regression_without_broadcast_joins(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(12, 5)) * (rng.random((12, 5)) < 0.6)
    targets = rng.normal(size=12)
    terms = [(int(i), int(j), weights[i, j]) for i, j in zip(*weights.nonzero())]
    solution_df = solve_ridge(
        create_small_df(spark, terms, "equation bigint, unknown bigint, weight double"),
        create_small_df(spark, enumerate(targets), "equation bigint, target double"),
        penalty=0.5,
        tolerance=1e-6,
    )
    exact = np.linalg.solve(weights.T @ weights + 0.5 * np.eye(5), weights.T @ targets)
    assert [row.value for row in sorted(solution_df.collect())] == pytest.approx(
        exact, abs=1e-6
    )


def test_every_held_out_game_has_win_probability(spark, any_tables):
    predictions_df = teams.win_prediction(spark, str(any_tables))
    columns = "game_id, game_date, home_team_id, away_team_id, margin > 0 as home_win"
    expected = run_duckdb(
        any_tables, f"select {columns} {DECIDED_GAMES_SQL} and {IS_HELD_OUT}"
    )
    assert_same_rows(predictions_df.drop("win_probability"), expected)
    assert all(0 < row.win_probability < 1 for row in predictions_df.collect())


def test_every_held_out_player_log_has_forecast(spark, any_tables):
    forecast_df = players.fantasy_forecast(spark, str(any_tables))
    expected_sql = f"""select game_id, player_id, game_date, fantasy_points from {DATED_PLAYER_LOGS_SQL}
        where fantasy_points is not null and {IS_HELD_OUT}"""
    assert_same_rows(forecast_df.drop("forecast"), run_duckdb(any_tables, expected_sql))
    assert all(np.isfinite(row.forecast) for row in forecast_df.collect())


def test_win_predictions_beat_home_win_rate_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    games = teams.win_prediction(spark, str(data_dir)).toPandas()
    baseline = run_duckdb(
        data_dir,
        f"select avg((margin > 0)::int) {DECIDED_GAMES_SQL} and not {IS_HELD_OUT}",
    )

    def log_loss(probability) -> float:
        return -np.log(np.where(games.home_win, probability, 1 - probability)).mean()

    assert log_loss(games.win_probability) <= 0.97 * log_loss(baseline[0][0].as_py())


def test_fantasy_forecasts_beat_mean_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = players.fantasy_forecast(spark, str(data_dir)).toPandas()
    baseline = run_duckdb(
        data_dir,
        f"select avg(fantasy_points) from {DATED_PLAYER_LOGS_SQL} where not {IS_HELD_OUT}",
    )
    mae = (predictions.fantasy_points - predictions.forecast).abs().mean()
    assert (
        mae <= 0.85 * (predictions.fantasy_points - baseline[0][0].as_py()).abs().mean()
    )


def test_forecasts_do_not_leak_current_or_future_outcomes(spark, odd_tables):
    day = "date'2026-01-15'"
    cutoff = date(2025, 10, 1)
    cases = [
        (forecasts.predict_wins, teams.game_results, "margin", "home_win"),
        (
            forecasts.forecast_fantasy_points,
            player_logs,
            "fantasy_points",
            "fantasy_points",
        ),
    ]
    for forecast_fn, source_fn, stat_col, label_col in cases:
        source_df = source_fn(spark, str(odd_tables))
        perturbed_df = source_df.withColumn(
            stat_col, expr(f"{stat_col} * if(game_date < {day}, 1, -3)")
        )
        before_df, after_df = (
            forecast_fn(df, cutoff).where(f"game_date <= {day}").drop(label_col)
            for df in (source_df, perturbed_df)
        )
        assert not before_df.where(f"game_date = {day}").isEmpty()
        assert_same_rows(after_df, before_df)


def test_approx_percentiles_are_within_rank_error_bound(spark, any_tables):
    groups = run_duckdb(
        any_tables,
        f"""select season_year, stat, list(value::double) as figures from {DATED_PLAYER_LOGS_SQL}
        unpivot (value for stat in (minutes, points, rebounds, assists, fantasy_points))
        group by all""",
    ).to_pylist()
    exact = {
        (group["season_year"], group["stat"]): np.array(group["figures"])
        for group in groups
    }
    rows = players.stat_percentiles(spark, str(any_tables)).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        values = exact[row[:2]]
        assert row.value_count == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_distinct_player_counts_are_within_five_percent(spark, any_tables):
    exact = run_duckdb(
        any_tables,
        f"""select season_year, month_start, count(*), count(distinct player_id)
        from (select *, date_trunc('month', game_date)::date as month_start from {DATED_PLAYER_LOGS_SQL})
        group by rollup (season_year, month_start)""",
    ).to_pylist()
    exact = {tuple(row.values())[:3]: tuple(row.values())[3] for row in exact}
    rows = players.distinct_player_counts(spark, str(any_tables)).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.grain == (
            "month" if row.month_start else "season" if row.season_year else "all"
        )
        assert row.players == pytest.approx(exact[row[1:4]], rel=0.05, abs=2)


def test_player_archetypes_form_valid_clustering(spark, any_tables):
    stats = ["points", "rebounds", "assists", "steals", "blocks", "fg3a"]
    profiles = run_duckdb(
        any_tables,
        f"""select player_id, count(*) as games, sum(columns({stats})) / sum(minutes)
        from {STAGED_PLAYER_LOGS} where minutes > 0 and {" + ".join(stats)} is not null
        group by player_id having games >= 10 order by player_id""",
    ).to_pandas()
    clustered = (
        players.player_archetypes(spark, str(any_tables))
        .orderBy("player_id")
        .toPandas()
    )
    assert clustered.iloc[:, :2].values.tolist() == profiles.iloc[:, :2].values.tolist()
    assert set(clustered.archetype) <= set(range(6))
    rates = profiles.iloc[:, 2:]
    features = ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0)
    assert_valid_clustering(
        features.values, clustered.archetype, clustered.distance, spread_left=0.5
    )
