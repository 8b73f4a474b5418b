"""Test scalar SQL expressions and exact rounding."""

import math
import random
from fractions import Fraction

import pytest

from hoopmart.functions import game_fields, measures, text, vectors
from hoopmart.operators.keys import summarize
from hoopmart.session import create_small_df


def assert_expression_results(
    spark, expression: str, data_type: str, cases: dict | list
):
    cases = list(cases.items()) if isinstance(cases, dict) else cases
    input_df = create_small_df(
        spark, [(value,) for value, _ in cases], f"x {data_type}"
    )
    results = [row[0] for row in input_df.selectExpr(expression).collect()]
    assert results == [expected for _, expected in cases]


def test_season_label(spark):
    cases = {
        "22024": "2024-25",
        "21999": "1999-00",
        "42008x": "2008-09",
        "2TBD": None,
        None: None,
    }
    assert_expression_results(spark, game_fields.season_label("x"), "string", cases)


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "OCT 22, 2024",
        "2024-02-30",
        "2024-1-5",
        "2024",
        " 2024-10-22",
        "",
        None,
    ]
    cases = {"2024-10-22T00:00:00": "2024-10-22", "2024-02-29": "2024-02-29"}
    expression = f"string({game_fields.parse_iso_date('x')})"
    assert_expression_results(
        spark, expression, "string", cases | dict.fromkeys(invalid)
    )


def test_null_result_defaults_to_loss_and_null_matchup_to_away(spark):
    results = {"W": True, "L": False, "w": False, None: False}
    assert_expression_results(spark, game_fields.win_flag("x"), "string", results)
    matchups = {"A vs. B": "home"} | dict.fromkeys(
        ["A @ B", "A vs B", "A VS. B", None], "away"
    )
    assert_expression_results(spark, game_fields.home_or_away("x"), "string", matchups)


def test_parses_only_valid_integers(spark):
    valid = {"12": 12, "12.0": 12, "-3": -3, "1.2e1": 12, f"{2**63 - 1}.0": 2**63 - 1}
    invalid = [
        "7.5",
        " 1",
        "1\n",
        "n/a",
        f"{2**63}",
        "1e30",
        "0x10",
        "1d",
        "１",
        "1e-30",
        None,
    ]
    assert_expression_results(
        spark, text.whole_number("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_parses_only_finite_numbers(spark):
    invalid = ["NaN", "Infinity", "1e999", " 1", "1f", "", None]
    cases = {"0.5": 0.5, ".5": 0.5, "-2E-1": -0.2} | dict.fromkeys(invalid)
    assert_expression_results(spark, text.finite_number("x"), "string", cases)


def test_number_formatting_matches_python(spark):
    percent_cases = {n / 1000: f"{n / 1000:.1%}" for n in range(1501)}
    assert_expression_results(
        spark, text.percent("x"), "double", percent_cases | {None: None}
    )
    signed_cases = [(3.0, "+3.0"), (-0.0, "+0.0"), (-1234.5, "-1234.5"), (None, None)]
    assert_expression_results(spark, text.signed("x"), "double", signed_cases)


def test_render_template_does_not_expand_placeholders_in_values(spark):
    df = create_small_df(spark, [("{b} %s", None)], "a string, b double")
    assert (
        df.select(text.render_template("<{a}|{b:percent}>")).first()[0]
        == "<{b} %s|N/A>"
    )


@pytest.mark.parametrize("places", [1, 3])
def test_ratios_round_half_away_from_zero(spark, places):
    rng = random.Random(0)
    pairs = [(1001, 2000), (-1, 25), (1, 20), (-1, 20), (1, -20), (0, 5)]
    pairs += [
        (rng.randint(-999, 999), rng.choice([-40, 3, 8, 2000])) for _ in range(300)
    ]
    df = create_small_df(spark, [*pairs, (1, 0)], "n bigint, d bigint")
    *results, zero_division_row = df.selectExpr(
        measures.rounded_ratio("n", "d", places)
    ).collect()
    assert zero_division_row[0] is None
    for (n, d), (result,) in zip(pairs, results):
        scaled = math.floor(abs(Fraction(n, d)) * 10**places + Fraction(1, 2))
        assert repr(result) == repr((scaled if n * d > 0 else -scaled) / 10**places)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0.5005], 0.501),
        ([-0.5005, None], -0.501),
        ([None], None),
        ([9e12] * 5 + [3.0], 7.5e12 + 0.5),
    ],
)
def test_decimal_mean_is_exact_and_does_not_overflow(spark, values, expected):
    df = create_small_df(spark, zip(values), "x double")
    result = summarize(df, [], {"mean": measures.decimal_mean("x", 3)}).first().mean
    assert result == expected


def test_is_valid_nonzero_vector(spark):
    invalid = [
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [],
        None,
    ]
    cases = [([1.0, 0.0], True), ([0.0, -1.0], True), *((v, False) for v in invalid)]
    assert_expression_results(
        spark, vectors.is_valid_nonzero_vector("x", 2), "array<float>", cases
    )


def test_cosine_similarity(spark):
    cases = [([2, 0], 1), ([1, 1], 0.707107), ([0, 1], 0), ([-1, 0], -1)]
    cases += [([0, 0], None), ([1], None)]
    assert_expression_results(
        spark,
        f"round({vectors.cosine_similarity('x', [1, 0])}, 6)",
        "array<float>",
        cases,
    )


def test_parses_vectors_of_any_length(spark):
    long_case = ("[" + ", ".join(["-0.25"] * 20_000) + "]", [-0.25] * 20_000)
    cases = [
        (" [1, 5e-1 ] ", [1.0, 0.5]),
        ("[]", []),
        ("[1,]", None),
        ("[nan]", None),
        long_case,
    ]
    assert_expression_results(spark, vectors.parse_vector("x"), "string", cases)
