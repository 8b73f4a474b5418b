"""Type casting and validation for multi-row text documents: feed responses and CSV files.

Loading a document is all-or-nothing. Rows are validated independently in any partition and the
results are aggregated per document, so a very large document does not create a straggler task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hoopmart.functions.text import finite_number, whole_number
from hoopmart.operators.joins import ROW_BYTES, lookup_join
from hoopmart.operators.keys import aggregate
from hoopmart.schemas import Field, TableSpec
from hoopmart.session import (
    materialize_with_metrics,
    materialize_as_table,
    get_shuffle_partitions,
    ensure_min_partitions,
)

LONG_DOCUMENT_BYTES = 1 << 20

# SQL builders that cast a cell's text to each declared type. Invalid values become null.
TYPE_CONVERTERS: dict[str, Callable[[str], str]] = {
    "string": lambda text: f"if({text} = '', null, {text})",
    "bigint": whole_number,
    "double": finite_number,
}


@dataclass(frozen=True)
class ValidationResult:
    """Typed ``rows`` from the accepted documents, and ``verdicts`` with one row per document."""

    rows: DataFrame
    verdicts: DataFrame
    documents: int
    rejected: int
    last_accepted_at: datetime | None

    @property
    def any_accepted(self) -> bool:
        return self.documents > self.rejected


def explode_documents(
    documents: DataFrame, text: str, explode_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Explode documents into rows with ``explode_fn``, repartitioning the rows of long ones."""
    is_long = f"coalesce(octet_length({text}), 0) > {LONG_DOCUMENT_BYTES}"
    short_df = explode_fn(ensure_min_partitions(documents.filter(f"not {is_long}")))
    long_df = explode_fn(documents.filter(is_long))
    return short_df.unionByName(
        long_df.repartition(get_shuffle_partitions(documents.sparkSession))
    )


def cast_and_check_cells(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast ``cells`` to the typed columns of ``spec`` and list rule violations in ``breaches``.

    ``cells`` holds the text of each declared column in order, or is null in a document's
    placeholder row. A non-null ``flaw`` names a row-level violation, in which case the cell checks
    are skipped. Each violation is a struct of ``rule`` and ``column_name``.
    """
    passthrough_cols = [
        column for column in rows.columns if column not in ("cells", "flaw")
    ]
    text_exprs = {field: f"get(cells, {i})" for i, field in enumerate(spec.fields)}
    # One transform() per type keeps the generated code small enough for the JVM to compile. A
    # separate expression for each column takes more than twice as long.
    cast_exprs, value_exprs = [], {}
    for data_type, convert in TYPE_CONVERTERS.items():
        if fields := [field for field in spec.fields if field.type == data_type]:
            array_args = ", ".join(text_exprs[field] for field in fields)
            cast_exprs.append(
                f"transform(array({array_args}), text -> {convert('text')}) as _{data_type}s"
            )
            value_exprs |= {
                field: f"get(_{data_type}s, {i})" for i, field in enumerate(fields)
            }
    check_exprs = [
        f"if({condition}, {_violation_expr(repr(rule), repr(field.name))}, null)"
        for field in spec.fields
        for rule, condition in build_cell_rules(
            field, text_exprs[field], value_exprs[field]
        ).items()
    ]
    violations_expr = (
        f"case when flaw is not null then array({_violation_expr('flaw', 'string(null)')})"
        f" when cells is null then array() else array_compact(array({', '.join(check_exprs)})) end"
    )
    typed_cols = [f"{value_exprs[field]} as {field.name}" for field in spec.fields]
    return rows.selectExpr("*", *cast_exprs).selectExpr(
        *passthrough_cols, *typed_cols, f"{violations_expr} as breaches"
    )


def validate_documents(checked_df: DataFrame) -> ValidationResult:
    """Accept or reject each document in ``checked_df``, materializing it so it is parsed only once.

    Documents are identified by ``source_id`` and timestamped by ``loaded_at``. Placeholder rows,
    which represent a document but hold no data, have a null ``source_row``.
    """
    flagged_df = checked_df.selectExpr("*", "size(breaches) > 0 as is_bad").drop(
        "breaches"
    )
    checked_df = materialize_as_table(flagged_df)
    counts_df = aggregate(
        checked_df,
        ["source_id", "loaded_at"],
        row_count="count(source_row)",
        bad_rows="count_if(is_bad)",
        first_bad_row="min(if(is_bad, source_row, null))",
    )
    status_df, metrics = materialize_with_metrics(
        counts_df.selectExpr("*", "bad_rows = 0 as accepted"),
        documents="count(1)",
        rejected="count_if(not accepted)",
        latest="string(max(if(accepted, loaded_at, null)))",
    )
    document_count, rejected_count, max_loaded_at = metrics.values()
    last_accepted_at = datetime.fromisoformat(max_loaded_at) if max_loaded_at else None
    rejected_ids_df = status_df.filter("not accepted").select("source_id")
    data_df = checked_df.filter("source_row is not null").drop("is_bad")
    accepted_df = lookup_join(
        data_df,
        rejected_ids_df,
        ["source_id"],
        "left_anti",
        size=rejected_count * ROW_BYTES,
    )
    return ValidationResult(
        accepted_df, status_df, document_count, rejected_count, last_accepted_at
    )


def _violation_expr(rule: str, column: str) -> str:
    return f"named_struct('rule', {rule}, 'column_name', {column})"


def build_cell_rules(field: Field, text: str, value: str) -> dict[str, str]:
    """Map each validation rule of a column to the SQL condition that detects a violation."""
    rules = {}
    if field.required:
        rules["required"] = f"coalesce({text}, '') = ''"
    if field.type != "string":
        rules["type"] = f"{value} is null and {text} != ''"
    if field.width:
        rules["width"] = f"length({text}) > {field.width}"
    return rules
