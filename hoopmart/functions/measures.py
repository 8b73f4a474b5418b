"""Box-score measures with exact, deterministic rounding.

Rankings, summaries and change detection all use rounded values, so a last digit that depended on
floating-point summation order would reorder teams and trigger paid model calls. Each measure is
therefore a ratio of integer aggregates, rounded half away from zero in integer arithmetic. The
aggregates are plain sums and counts, which support partial aggregation before the shuffle and also
work as window functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

RATE_PLACES = 3
MEAN_PLACES = 1
MILLION = 1_000_000

# Percentage of a possession used by one free throw attempt.
FREE_THROW_WEIGHT_PERCENT = 44


@dataclass(frozen=True)
class Measure:
    """A SQL ``formula`` whose placeholders refer to the aggregate expressions in ``totals``."""

    formula: str
    totals: Mapping[str, str]


def collect_aggregates(measures: Mapping[str, Measure]) -> dict[str, str]:
    """Return the distinct aggregate expressions that ``measures`` need, keyed by column alias."""
    agg_exprs = dict.fromkeys(
        expr for measure in measures.values() for expr in measure.totals.values()
    )
    return {f"_total_{i}": expr for i, expr in enumerate(agg_exprs)}


def build_measure_exprs(measures: Mapping[str, Measure]) -> list[str]:
    """Build select expressions for ``measures`` over the :func:`collect_aggregates` columns."""
    column_by_expr = {
        expr: column for column, expr in collect_aggregates(measures).items()
    }
    select_exprs = []
    for name, measure in measures.items():
        columns = {
            field: column_by_expr[expr] for field, expr in measure.totals.items()
        }
        select_exprs.append(f"{measure.formula.format(**columns)} as {name}")
    return select_exprs


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide two integers, rounding half away from zero; null if the denominator is 0."""
    scale = 10**places
    rounding_offset = f"if(({numerator}) < 0, -1, 1) * abs({denominator})"
    scaled_ratio = f"({2 * scale} * ({numerator}) + {rounding_offset}) div nullif(2 * ({denominator}), 0)"
    return f"(double({scaled_ratio}) / {scale})"


def total(agg_expr: str) -> Measure:
    """Wrap a single aggregate expression as a measure."""
    return Measure("{value}", {"value": agg_expr})


def rate(numerator: str, denominator: str, places: int = RATE_PLACES) -> Measure:
    """Return the rounded ratio of two integer aggregate expressions."""
    return Measure(
        rounded_ratio("{part}", "{whole}", places),
        {"part": numerator, "whole": denominator},
    )


def mean(column: str) -> Measure:
    """Return the mean of an integer column, ignoring nulls."""
    return rate(f"sum({column})", f"count({column})", MEAN_PLACES)


def decimal_mean(
    column: str, places: int = MEAN_PLACES, few_rows: bool = False
) -> Measure:
    """Return the mean of a double column read to six decimal places, ignoring nulls.

    Integer parts and millionths are summed separately, so a group of trillions of rows fits in 64
    bits until the final division. ``few_rows`` keeps that division in 64 bits too, which is much
    faster for a small window frame that is evaluated at every row.
    """
    fraction = f"({column} - bigint({column}))"
    cast_type = "bigint" if few_rows else "decimal(20, 0)"
    numerator = f"cast({{units}} as {cast_type}) * {MILLION} + {{millionths}}"
    denominator = f"cast({{count}} as {cast_type}) * {MILLION}"
    agg_exprs = {
        "units": f"sum(bigint({column}))",
        "millionths": f"sum(bigint({fraction} * {MILLION} + signum({column}) / 2))",
        "count": f"count({column})",
    }
    return Measure(rounded_ratio(numerator, denominator, places), agg_exprs)


def win_rate(condition: str) -> Measure:
    """Return the win rate over games that match ``condition``; null if there are none."""
    return rate(f"count_if(is_win and {condition})", f"count_if({condition})")


def shooting_rate(made: str, attempted: str) -> Measure:
    """Return shots made divided by shots attempted, over games where both are non-null."""
    both_not_null = f"{made} is not null and {attempted} is not null"
    return rate(
        f"sum(if({both_not_null}, {made}, null))",
        f"sum(if({both_not_null}, {attempted}, null))",
    )


def possessions_in_hundredths(
    fga: str = "fga", fta: str = "fta", turnovers: str = "turnovers"
) -> str:
    """Return possessions used by shots, free throws and turnovers, scaled by 100 to stay exact."""
    return f"(100 * {fga} + {FREE_THROW_WEIGHT_PERCENT} * {fta} + 100 * {turnovers})"


GAMES = total("count(1)")
WINS = total("count_if(is_win)")
LOSSES = Measure("{games} - {wins}", {"games": "count(1)", "wins": "count_if(is_win)"})
WIN_PCT = rate("count_if(is_win)", "count(1)")

TRUE_SHOOTING = Measure(
    rounded_ratio(
        "50 * {points}", possessions_in_hundredths("{fga}", "{fta}", "0"), RATE_PLACES
    ),
    {"points": "sum(points)", "fga": "sum(fga)", "fta": "sum(fta)"},
)
POSSESSIONS_PER_GAME = Measure(
    rounded_ratio(
        possessions_in_hundredths("{fga}", "{fta}", "{lost}"),
        "100 * {games}",
        MEAN_PLACES,
    ),
    {
        "fga": "sum(fga)",
        "fta": "sum(fta)",
        "lost": "sum(turnovers)",
        "games": "count(1)",
    },
)
