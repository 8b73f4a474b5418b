"""Parse landed responses from the statistics feed against the declared raw schemas.

A response is JSON of the form ``{"headers": [...], "rowSet": [[...], ...]}``. The declared columns
act as an allowlist: headers match case-insensitively and in any order, extra columns are dropped,
and missing ones are null. The feed can therefore add or reorder columns without breaking a load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, from_json, lit, regexp_replace

from hoopmart.operators.keys import aggregate, union_all, explode_structs
from hoopmart.schemas import RAW_PLAYER_LOGS, RAW_TEAM_LOGS, RAW_TEAMS, TableSpec
from hoopmart.sources.documents import (
    ValidationResult,
    cast_and_check_cells,
    explode_documents,
    validate_documents,
)

DEFAULT_SEASON = "2025-26"
REGULAR_SEASON = "Regular Season"
ENDPOINTS = {
    RAW_TEAMS: "teams",
    RAW_TEAM_LOGS: "team_logs",
    RAW_PLAYER_LOGS: "player_logs",
}

# Spark would parse decimals as doubles and could lose precision, so decimals outside strings and
# headers are quoted first. The pattern skips all other content and captures the next decimal.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_HEADERS_PATTERN = rf'"headers"\s*+:\s*+\[(?:[^"\]]++|{_STRING_PATTERN})*+'
_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]*+)(?![0-9.eE])"
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)
_NEXT_DECIMAL_PATTERN = rf'\G((?:[^"0-9-]++|{_INTEGER_PATTERN}|{_HEADERS_PATTERN}|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})'

# Spark's JSON parser ignores anything after the first value. To reject trailing content, the body
# is wrapped in an array and followed by a checksum sentinel (``seal``) that it cannot forge.
# Headers are parsed as variants to preserve their JSON type.
_ENVELOPE_SCHEMA = (
    "array<struct<headers: array<variant>, rowSet: array<array<string>>, seal: string>>"
)
_BODY_CHECKSUM_EXPR = "md5(body)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def season_range(first: str, last: str) -> list[str]:
    """Return the season labels from ``first`` to ``last``, inclusive."""
    if not all(re.fullmatch(r"[0-9]{4}-[0-9]{2}", label) for label in (first, last)):
        raise ValueError(
            f"seasons are written like {DEFAULT_SEASON}, not {first!r} and {last!r}"
        )
    years = range(int(first[:4]), int(last[:4]) + 1)
    labels = [f"{year:04d}-{(year + 1) % 100:02d}" for year in years]
    if labels[:1] != [first] or labels[-1:] != [last]:
        raise ValueError(f"{first} to {last} is not a range of seasons")
    return labels


def filter_responses(responses: DataFrame, spec: TableSpec, *seasons: str) -> DataFrame:
    """Select the responses for a raw table: all team lists, but only regular-season box scores.

    Box scores are limited to ``seasons`` if any are given.
    """
    filtered_df = responses.filter(col("endpoint") == ENDPOINTS[spec])
    if spec == RAW_TEAMS:
        return filtered_df
    filtered_df = filtered_df.filter(col("season_type") == REGULAR_SEASON)
    return filtered_df.filter(col("season").isin(*seasons)) if seasons else filtered_df


def parse_responses(responses: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``responses`` into typed rows, each with its violations of ``spec``.

    ``source_id`` identifies the response and ``source_row`` is 1-based. A malformed or empty
    response produces one placeholder row with a null ``source_row``.
    """
    positions_sql = ", ".join(
        f"int(array_position(headers, '{name}')) - 1" for name in spec.columns
    )
    cells_sql = ", ".join(
        f"get(entry, positions[{i}])" for i in range(len(spec.fields))
    )

    def explode_rows(df: DataFrame) -> DataFrame:
        passthrough_cols = ["source_id", "season", "loaded_at"]
        return (
            _parse_body(
                df.withColumnsRenamed(
                    {"response_id": "source_id", "fetched_at": "loaded_at"}
                )
            )
            .selectExpr(
                *passthrough_cols,
                "entries",
                "array_size(headers) as header_count",
                f"array({positions_sql}) as positions",
            )
            .selectExpr("*", "posexplode_outer(entries) as (index, entry)")
            .selectExpr(
                *passthrough_cols,
                "index + 1L as source_row",
                f"if(entry is null, null, array({cells_sql})) as cells",
                "case when header_count is null then 'unreadable'"
                " when array_size(entry) != header_count then 'row_length' end as flaw",
            )
        )

    return cast_and_check_cells(
        explode_documents(responses, "body", explode_rows), spec
    )


def extract_responses(
    responses: DataFrame, spec: TableSpec, *seasons: str
) -> ValidationResult:
    """Filter, cast and validate responses. One invalid row rejects the whole response."""
    return validate_documents(
        parse_responses(filter_responses(responses, spec, *seasons), spec)
    )


def count_schema_violations(responses: DataFrame) -> DataFrame:
    """Count violating rows per response, rule and column, including playoff responses."""

    def find_violations(spec: TableSpec, endpoint: str) -> DataFrame:
        checked_df = parse_responses(
            responses.filter(col("endpoint") == endpoint), spec
        )
        return explode_structs(
            checked_df,
            "breaches",
            "source_id as response_id",
            f"'{endpoint}' as endpoint",
        )

    violations_df = union_all(
        find_violations(spec, endpoint) for spec, endpoint in ENDPOINTS.items()
    )
    group_cols = ["response_id", "rule", "column_name", "endpoint"]
    return aggregate(violations_df, group_cols, violations="count(1)")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report extra and missing columns in parseable responses, with counts and first/last seen."""
    when_clauses = " ".join(
        f"when '{endpoint}' then array({', '.join(map(repr, spec.columns))})"
        for spec, endpoint in ENDPOINTS.items()
    )
    column_diff_expr = (
        "concat(array_except(headers, expected), array_except(expected, headers))"
    )
    drift_df = (
        _parse_body(responses.filter(col("endpoint").isin(*ENDPOINTS.values())))
        .selectExpr(
            "endpoint",
            "fetched_at",
            "headers",
            f"case endpoint {when_clauses} end expected",
        )
        .selectExpr("*", f"explode({column_diff_expr}) as column_name")
        .selectExpr(
            "*",
            "if(array_contains(expected, column_name), 'missing', 'extra') as drift",
        )
    )
    return aggregate(
        drift_df,
        ["endpoint", "column_name", "drift"],
        responses="count(1)",
        first_seen="min(fetched_at)",
        last_seen="max(fetched_at)",
    )


def _parse_body(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``entries`` and lower-case ``headers``; both are null if malformed."""
    passthrough_cols = [column for column in responses.columns if column != "body"]
    payload = "get(envelope, 0)"
    is_well_formed = (
        f"size(envelope) = 2 and get(envelope, 1).seal = {_BODY_CHECKSUM_EXPR}"
        f" and forall({payload}.headers, header -> schema_of_variant(header) <=> 'STRING')"
        f" and forall({payload}.rowSet, entry -> entry is not null)"
    )
    quoted_body = regexp_replace("body", _NEXT_DECIMAL_PATTERN, '$1"$2"')
    envelope_json = concat(
        lit("["), quoted_body, lit(',{"seal":"'), expr(_BODY_CHECKSUM_EXPR), lit('"}]')
    )
    envelope = from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    return (
        responses.withColumn("envelope", envelope)
        .selectExpr("*", f"{is_well_formed} as readable")
        .selectExpr(
            *passthrough_cols,
            f"if(readable, transform({payload}.headers, h -> lower(string(h))), null) as headers",
            f"if(readable, {payload}.rowSet, null) as entries",
        )
    )
