"""Registers stored tables in the Spark catalog, with one namespace per layer."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hoopmart.schemas import RAW_TABLES, STORED_TABLES, VECTOR_STORE, Field, TableSpec
from hoopmart.session import new_scratch_path
from hoopmart.sources.folders import Folder
from hoopmart.sources.inputs import input_fields
from hoopmart.sources.tables import Snapshot, StoredTable

DEFAULT_NAME = "hoopmart"
LAYERS = ("raw", "staging", "marts")


class CatalogTable(StoredTable):
    """A stored table exposed to SQL through a catalog view over its current snapshot.

    The view is replaced in a single statement, so readers see either the old or the new snapshot.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str, name: str):
        super().__init__(spark, spec, path)
        self.name = name

    def is_borrowed(self) -> bool:
        """Return whether the catalog name resolves to a query instead of the stored data."""
        return self.edition().query is not None

    def lend_name(self, query: str) -> None:
        """Point the catalog view at ``query`` until the next :meth:`replace`."""
        snapshot = replace(self.edition(), query=query)
        self._show(snapshot)
        super()._publish(snapshot)

    def sync_catalog(self) -> None:
        """Sync the catalog view with the stored snapshot, e.g. after a crash or in a new session."""
        if (snapshot := self.edition()).number:
            self._show(snapshot)

    def _show(self, snapshot: Snapshot) -> None:
        columns = (
            ""
            if snapshot.query
            else f"({_format_view_columns(self.spec, snapshot.schema.names)})"
        )
        view_clause = (
            f"view {self.name} {columns} comment {_quote_sql_string(self.spec.comment)}"
        )
        try:
            self.spark.sql(
                f"create or replace {view_clause} as {snapshot.query or self._select(snapshot)}"
            )
        except AnalysisException as error:
            if "EXPECT_VIEW_NOT_TABLE" in str(error.getCondition()):
                raise ValueError(
                    f"{self.name} is someone's managed or external table"
                ) from error
            raise

    def _select(self, snapshot: Snapshot) -> str:
        if not snapshot.partitions:
            return f"select inline(cast(array() as array<{snapshot.schema.simpleString()}>))"
        folders = ",".join(
            sorted(partition.folder for partition in snapshot.partitions)
        )
        columns = ", ".join(f"`{name}`" for name in snapshot.schema.names)
        table_ref = _parquet_table_ref(f"{self.path}/{{{folders}}}")
        return f"select {columns} from {table_ref} where {snapshot.is_live}"

    def _publish(self, snapshot: Snapshot) -> None:
        super()._publish(snapshot)
        self.sync_catalog()


class Warehouse:
    """All tables under one root folder, named ``<name>_<layer>.<table>`` in Spark's catalog.

    The folder is the source of truth. Opening a warehouse registers its tables in the catalog, so
    it works without a metastore and recovers from a job that was interrupted while publishing.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = DEFAULT_NAME):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} cannot start the name of a namespace")
        self.spark = spark
        self.name = name
        self.root = Folder(spark, root).uri()
        self.namespaces = {layer: f"{name}_{layer}" for layer in LAYERS}
        for layer, namespace in self.namespaces.items():
            # Dropping a namespace deletes its location, so keep that separate from the table data.
            location = _quote_sql_string(f"{self.root}/_namespaces/{layer}")
            clauses = f"comment {_quote_sql_string(self.root)} location {location}"
            spark.sql(f"create namespace if not exists {namespace} {clauses}")
            if spark.catalog.getDatabase(namespace).description != self.root:
                raise ValueError(
                    f"{namespace} belongs to another folder; choose another name"
                )
        for spec in STORED_TABLES:
            self.table(spec).sync_catalog()

    def name_of(self, spec: TableSpec) -> str:
        return f"{self.namespaces[spec.layer]}.{spec.name}"

    def table(self, spec: TableSpec) -> CatalogTable:
        path = f"{self.root}/{spec.layer}/{spec.name}"
        return CatalogTable(self.spark, spec, path, self.name_of(spec))

    def unused_folders(self) -> list[str]:
        """List the folders no table references. They are safe to delete while no job is running."""
        return [
            folder
            for spec in STORED_TABLES
            for folder in self.table(spec).unused_folders()
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table from its declared view, attached files or current snapshot."""
        table = self.table(spec)
        return self.spark.table(table.name) if table.is_borrowed() else table.read()

    def create_missing_tables(self) -> None:
        """Create the raw tables and vector store with types and comments, keeping existing data."""
        for spec in (*RAW_TABLES, VECTOR_STORE):
            self.table(spec).create()

    def attach(self, spec: TableSpec, path: str) -> None:
        """Register externally managed Parquet files as a table without copying them."""
        columns = (
            f"cast(`{f.name}` as {f.type}) as `{f.name}`" for f in input_fields(spec)
        )
        table_ref = _parquet_table_ref(Folder(self.spark, path).uri())
        self.table(spec).lend_name(f"select {', '.join(columns)} from {table_ref}")

    def declare_view(self, spec: TableSpec, query: str) -> None:
        """Define a table as a view that is evaluated on every read and never materialized."""
        self.table(spec).lend_name(query)


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty temporary warehouse. On exit, drop its namespaces but keep its files."""
    name = f"{DEFAULT_NAME}_{uuid.uuid4().hex[:12]}"
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), name)
    try:
        yield warehouse
    finally:
        for namespace in warehouse.namespaces.values():
            spark.sql(f"drop namespace {namespace} cascade")


def _format_view_columns(spec: TableSpec, columns: list[str]) -> str:
    fields_by_name = {field.name: field for field in (*spec.fields, *spec.stamps)}
    comments = {
        name: f" comment {_quote_sql_string(_format_column_comment(field))}"
        for name, field in fields_by_name.items()
    }
    return ", ".join(f"`{name}`{comments.get(name, '')}" for name in columns)


def _format_column_comment(field: Field) -> str:
    """Add the length limit and constraints to the comment, since view columns cannot have them."""
    width_note = f"; at most {field.width} characters" if field.width else ""
    return f"{field.comment}{width_note}{'; required' if field.required else ''}"


def _parquet_table_ref(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
