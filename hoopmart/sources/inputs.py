"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.schemas import (
    LOADED_AT,
    RAW_PLAYER_LOGS,
    RAW_TEAM_LOGS,
    Field,
    TableSpec,
    to_ddl,
)
from hoopmart.session import create_small_df
from hoopmart.sources.folders import Folder


def input_path(data_dir: str, spec: TableSpec) -> str:
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def input_fields(spec: TableSpec) -> tuple[Field, ...]:
    """Return the declared fields, plus ``loaded_at`` for game logs, which span multiple loads."""
    audit_fields = (LOADED_AT,) if spec in (RAW_TEAM_LOGS, RAW_PLAYER_LOGS) else ()
    return (*spec.fields, *audit_fields)


def input_schema(spec: TableSpec) -> str:
    return to_ddl(*input_fields(spec))


def read_input(
    spark: SparkSession, data_dir: str, spec: TableSpec, missing_ok: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference.

    With ``missing_ok``, a missing table is read as empty. A corrupt table still fails.
    """
    if missing_ok and not Folder(spark, str(data_dir)).holds(f"{spec.name}.parquet"):
        return create_small_df(spark, [], input_schema(spec))
    return spark.read.schema(input_schema(spec)).parquet(input_path(data_dir, spec))
