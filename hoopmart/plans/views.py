"""SQL definitions of the staging and mart models, used to create catalog views."""

from __future__ import annotations

from hoopmart.functions.measures import build_measure_exprs, collect_aggregates
from hoopmart.operators.ranking import rank_from_counts
from hoopmart.plans.marts import MartModel
from hoopmart.plans.staging import StagingModel, version_order


def staging_view_sql(
    model: StagingModel, raw_table: str, raw_columns: list[str]
) -> str:
    """Return a query over ``raw_table`` equivalent to a full refresh of the staging table."""
    window = f"partition by {', '.join(model.table.key)} order by {version_order(raw_columns)}"
    return f"""
        select {", ".join(model.select_list)}
        from (select *, row_number() over ({window}) as version_no from {raw_table})
        where version_no = 1"""


def mart_view_sql(model: MartModel, staging_table: str) -> str:
    """Return a query that builds the mart from ``staging_table``."""
    key = ", ".join(model.table.key)
    aggregates = ", ".join(
        f"{expr} as {name}" for name, expr in collect_aggregates(model.measures).items()
    )
    columns = [f"figures.{column}" for column in model.figure_columns]
    return f"""
        with totals as (
            select {key}, {aggregates} from {staging_table} where {model.condition} group by {key}
        ), figures as (
            select {key}, {", ".join(build_measure_exprs(model.measures))} from totals
        )
        select {", ".join([*columns, *model.shown_ranks])}
        from figures {" ".join(_rank_join_sql(model, rank_column) for rank_column in model.ranks)}"""


def _rank_join_sql(model: MartModel, rank_column: str) -> str:
    measure = model.ranks[rank_column]
    key = [*model.ranked_within, measure]
    rank_expr = rank_from_counts(
        "count(1)", measure, model.ranked_within, model.nulls_first
    )
    rank_query = f"select {', '.join(key)}, {rank_expr} as {rank_column} from figures group by {', '.join(key)}"
    join_condition = " and ".join(
        f"figures.{column} <=> by_{measure}.{column}" for column in key
    )
    return f"left join ({rank_query}) as by_{measure} on {join_condition}"
