"""Strict CSV parsing for staged files, and CSV exports that round-trip without loss.

Files in a directory can be any size and are read with Spark's CSV reader. Staged files are stored
as table rows and need line-level error reporting, so they are parsed with string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopmart.operators.joins import lookup_join
from hoopmart.operators.keys import aggregate
from hoopmart.schemas import TableSpec, to_ddl
from hoopmart.session import materialize_as_table, ensure_min_partitions
from hoopmart.sources.documents import (
    ValidationResult,
    cast_and_check_cells,
    explode_documents,
    validate_documents,
)
from hoopmart.sources.folders import Folder

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"^(?>{_CSV_FIELD_PATTERN})(?:,(?>{_CSV_FIELD_PATTERN}))*+\z"

_EXPORT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_PREFIX = "export-"
_FILE_METADATA_EXPRS = (
    "xxhash64(_metadata.file_path) as source_id",
    "convert_timezone('UTC', to_timestamp_ntz(_metadata.file_modification_time)) as loaded_at",
)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file_path`` under ``path`` with its ``source_id`` and mtime (``loaded_at``)."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(*_FILE_METADATA_EXPRS, "_metadata.file_path")


def extract_folder(files: DataFrame, path: str, spec: TableSpec) -> ValidationResult:
    """Cast and validate the plain or compressed CSV ``files`` listed under ``path``.

    Fields are mapped by position, and quoted fields may contain line breaks. ``source_row`` is the
    record number within a file, with the header as 1. One invalid record rejects the whole file.
    """
    raw_schema = ", ".join(f"{name} string" for name in [*spec.columns, "malformed"])
    read_options = {
        name: value for name, value in _EXPORT_CSV_OPTIONS.items() if name != "lineSep"
    }
    reader = files.sparkSession.read.schema(raw_schema).options(**read_options)
    records_df = reader.csv(
        path, multiLine=True, columnNameOfCorruptRecord="malformed"
    ).selectExpr(
        *_FILE_METADATA_EXPRS,
        "monotonically_increasing_id() as position",
        f"array({', '.join(spec.columns)}) as cells",
        "if(malformed is null, null, 'row_length') as flaw",
    )
    # Each file is read by a single task, so its records get consecutive positions.
    records_df = materialize_as_table(records_df)
    offsets_df = aggregate(records_df, ["source_id"], start="min(position)")
    numbered_df = lookup_join(records_df, offsets_df, ["source_id"]).selectExpr(
        "source_id", "position - start + 2 as source_row", "loaded_at", "cells", "flaw"
    )
    with_headers_df = numbered_df.unionByName(
        files.drop("file_path"), allowMissingColumns=True
    )
    return validate_documents(cast_and_check_cells(with_headers_df, spec))


def parse_csv_files(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the staged files for ``spec`` by position into typed rows with their violations.

    ``source_id`` identifies the file and ``source_row`` is the line number, with the header as 1.
    Empty lines are skipped, and each header becomes a placeholder row with a null ``source_row``.
    """

    def explode_lines(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "file_id",
            "staged_at",
            r"posexplode(split(csv_text, r'\r?\n')) as (index, line)",
        ).filter("index = 0 or line != ''")

    fields_expr = (
        f"regexp_extract_all(concat(line, ','), r'({_CSV_FIELD_PATTERN}),', 1)"
    )
    unquote_expr = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    is_data = f"index > 0 and line rlike r'{_CSV_LINE_PATTERN}'"
    lines_df = (
        explode_documents(
            files.filter(col("target_table") == spec.name), "csv_text", explode_lines
        )
        .selectExpr(
            "*",
            f"if({is_data}, transform({fields_expr}, f -> {unquote_expr}), null) as cells",
        )
        .selectExpr(
            "file_id as source_id",
            "if(index > 0, index + 1L, null) as source_row",
            "staged_at as loaded_at",
            "cells",
            "case when index > 0 and cells is null then 'quoting'"
            f" when array_size(cells) != {len(spec.fields)} then 'row_length' end as flaw",
        )
    )
    return cast_and_check_cells(lines_df, spec)


def extract(files: DataFrame, spec: TableSpec) -> ValidationResult:
    """Cast and validate the staged files for ``spec``. One invalid line rejects the whole file."""
    return validate_documents(parse_csv_files(files, spec))


def export_csv(df: DataFrame, spec: TableSpec, path: str) -> str:
    """Write the declared columns as gzip CSV with upper-case headers and return the output path.

    Each export goes to the next numbered directory under ``path`` and supersedes the previous one
    only once it is complete, so readers never see a partial export or a mix of two.
    """
    exports = _list_exports(Folder(df.sparkSession, path))
    export_number = int(exports[-1].removeprefix(_EXPORT_PREFIX)) + 1 if exports else 1
    export_dir = f"{path.rstrip('/')}/{_EXPORT_PREFIX}{export_number:06d}"
    export_df = ensure_min_partitions(df.select(spec.columns)).toDF(
        *(name.upper() for name in spec.columns)
    )
    writer = export_df.write.options(
        **_EXPORT_CSV_OPTIONS, quoteAll=True, compression="gzip"
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).csv(
        export_dir
    )
    return export_dir


def read_export(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read the latest complete export under ``path``. Empty strings are read as null.

    The read fails if the header differs from the declared columns or a value has the wrong type.
    """
    export_dir = find_latest_export(spark, path)
    if export_dir is None:
        raise FileNotFoundError(f"{path} holds no complete export")
    reader = spark.read.schema(to_ddl(*spec.fields)).options(**_EXPORT_CSV_OPTIONS)
    return reader.csv(export_dir, multiLine=True, mode="FAILFAST", enforceSchema=False)


def find_latest_export(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete export under ``path``, or None."""
    folder = Folder(spark, path)
    completed = (
        name
        for name in reversed(_list_exports(folder))
        if folder.holds(f"{name}/_SUCCESS")
    )
    return next((f"{folder.path}/{name}" for name in completed), None)


def _list_exports(folder: Folder) -> list[str]:
    return folder.glob(_EXPORT_PREFIX + "[0-9]" * 6)
