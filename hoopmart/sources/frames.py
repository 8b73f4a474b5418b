"""Conform a DataFrame from any other source to a declared table schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hoopmart.functions.game_fields import timestamp_literal
from hoopmart.schemas import TableSpec
from hoopmart.session import observe_metrics
from hoopmart.sources.documents import TYPE_CONVERTERS, build_cell_rules


def select_allowed_columns(df: DataFrame, allowed_cols: Sequence[str]) -> DataFrame:
    """Select the lower-case ``allowed_cols`` in order, filling missing columns with null.

    Names match case-insensitively. If a name is duplicated, the first occurrence is used.
    """
    input_cols = [column.lower() for column in df.columns]
    positional_df = df.toDF(*(f"_{position}" for position in range(len(input_cols))))
    select_exprs = (
        f"_{input_cols.index(name)}" if name in input_cols else "string(null)"
        for name in allowed_cols
    )
    return positional_df.selectExpr(*select_exprs).toDF(*allowed_cols)


def conform_to_schema(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return ``df`` cast to the declared schema, and a callable for its metrics once written.

    Numeric columns are cast via string only if their type differs from the declared one. The
    metrics are the total ``rows_read`` and a violation count for each ``<column>: <rule>``. Rows
    keep their ``loaded_at`` if they have one; otherwise it defaults to the current time.
    """
    input_df = select_allowed_columns(df, [*spec.columns, "loaded_at"])
    dtypes = dict(input_df.dtypes)
    select_exprs = []
    metric_exprs = {"rows_read": "count(1)"}
    for field in spec.fields:
        if dtypes[field.name] == field.type != "string":
            value_expr = field.name
            rules = {"required": f"{value_expr} is null"} if field.required else {}
            if field.type == "double":
                rules["type"] = f"not abs({value_expr}) < double('inf')"
        else:
            text_expr = f"string({field.name})"
            value_expr = TYPE_CONVERTERS[field.type](text_expr)
            rules = build_cell_rules(field, text_expr, value_expr)
        select_exprs.append(f"{value_expr} as {field.name}")
        metric_exprs |= {
            f"{field.name}: {rule}": f"count_if({condition})"
            for rule, condition in rules.items()
        }
    input_df, get_metrics = observe_metrics(input_df, **metric_exprs)
    loaded_at_expr = f"coalesce(cast(loaded_at as timestamp_ntz), {timestamp_literal()}) as loaded_at"
    return input_df.selectExpr(*select_exprs, loaded_at_expr), get_metrics
