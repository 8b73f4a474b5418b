"""Tests for stored tables: upserts, failure recovery and catalog registration."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hoopmart.schemas import RAW_TEAMS, TEAM_MART, VECTOR_STORE, TableSpec
from hoopmart.session import create_small_df
from hoopmart.sources.folders import Folder
from hoopmart.sources.tables import StoredTable
from hoopmart.sources.warehouse import CatalogTable, Warehouse
from tests import made_up
from tests.compare import to_sorted_rows

SCORES = TableSpec(
    "marts", "scores", "Made up for the tests", key=("id",), part="season"
)
LOG = TableSpec("marts", "log", "Made up for the tests", key=("id",))
INITIAL_ROWS = [(1, "a", 1), (2, "b", 1), (3, None, 1)]


@pytest.fixture
def scores(spark):
    return lambda *rows: create_small_df(
        spark, rows, "id bigint, season string, version bigint"
    )


@pytest.fixture
def table(spark, tmp_path, scores):
    return StoredTable(spark, SCORES, str(tmp_path / "with space")).replace(
        scores(*INITIAL_ROWS)
    )


def read_catalog_rows(warehouse) -> list[tuple]:
    """Return the sorted team mart rows, read through the catalog as a SQL user would."""
    return to_sorted_rows(warehouse.spark.table(warehouse.name_of(TEAM_MART)))


def reopen_warehouse(warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root, warehouse.name)


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    "spec", [SCORES, LOG], ids=["a season", "a table without parts"]
)
def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path, settings, spec):
    settings("spark.sql.files.maxRecordsPerFile", "10")
    table = StoredTable(spark, spec, str(tmp_path))
    df = spark.range(100).selectExpr("id", "'a' as season", "1L as version")
    table.replace(df.coalesce(1))

    def upsert_and_get_written_ids(condition: str) -> list[int]:
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.upsert(df.filter(condition).selectExpr("id", "season", "2L as version"))
        new_files = sorted(set(tmp_path.rglob("*.parquet")) - existing_files)
        return sorted(pq.read_table(new_files, partitioning=None)["id"].to_pylist())

    assert (
        upsert_and_get_written_ids("id = 42")
        == upsert_and_get_written_ids("id in (41, 49)")
        == list(range(40, 50))
    )
    assert [path.endswith("/batch=2") for path in table.unused_folders()] == [True]
    assert to_sorted_rows(table.read()) == [
        (n, "a", 1 + (n in (41, 42, 49))) for n in range(100)
    ]
    assert len(upsert_and_get_written_ids("true")) == table.read().count() == 100
    assert not table.edition().retired and len(table.edition().partitions) == 1


def test_upserting_new_keys_does_not_rewrite_existing_rows(table, scores):
    table.upsert(scores((4, "b", 1), (5, "b", 1)))
    assert table.unused_folders() == [] and not table.edition().retired
    assert to_sorted_rows(table.read()) == [*INITIAL_ROWS, (4, "b", 1), (5, "b", 1)]


def test_compaction_merges_only_fragmented_partitions(table, scores):
    table.upsert(scores((4, "b", 1)), properties={"unit": "points"})
    table.compact()
    assert len(table.edition().partitions) == 3 and table.edition().properties == {
        "unit": "points"
    }
    assert ["/part=b/" in path for path in table.unused_folders()] == [True, True]
    assert to_sorted_rows(table.read()) == [*INITIAL_ROWS, (4, "b", 1)]


def test_upsert_moves_rows_between_partitions_without_duplicates(table, scores):
    table.upsert(scores((1, None, 2), (3, "b", 2)))
    assert to_sorted_rows(table.read()) == [(1, None, 2), (2, "b", 1), (3, "b", 2)]
    assert {partition.part for partition in table.edition().partitions} == {
        "b",
        "unknown",
    }


def test_older_version_does_not_overwrite_newer_version(table, scores):
    table.upsert(scores((1, "b", 0), (2, "a", 5)), version="version")
    assert to_sorted_rows(table.read()) == [(1, "a", 1), (2, "a", 5), (3, None, 1)]


def test_upsert_deletes_withdrawn_keys_unless_reinserted(table, scores):
    table.upsert(scores((2, "b", 2)), withdraw=scores(*INITIAL_ROWS[:2]).select("id"))
    assert to_sorted_rows(table.read()) == [(2, "b", 2), (3, None, 1)]


def test_empty_upsert_writes_nothing(table, scores):
    table.upsert(scores())
    assert table.edition().number == 1


def test_reads_are_snapshot_isolated(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(table.read())) == (
        INITIAL_ROWS,
        INITIAL_ROWS[:1],
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().selectExpr(
        "id", "season", "if(id = 2, raise_error('x'), 7L) as version"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert to_sorted_rows(table.read()) == INITIAL_ROWS


def test_upsert_interrupted_before_commit_loses_no_data_and_can_be_retried(
    table, scores, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", stop)
        table.upsert(scores((1, "b", 2)))
    assert to_sorted_rows(table.read()) == INITIAL_ROWS
    table.upsert(scores((1, "b", 2)))
    assert to_sorted_rows(table.read()) == [(1, "b", 2), *INITIAL_ROWS[1:]]


def test_concurrent_write_conflict_fails_the_later_commit(table, scores):
    def commit_concurrent_write(*_):
        table.upsert(scores((9, "z", 1)))

    with pytest.raises(FileExistsError):
        table.upsert(scores((1, "a", 2)), before_publish=commit_concurrent_write)
    assert to_sorted_rows(table.read()) == [*INITIAL_ROWS, (9, "z", 1)]


def test_partition_overwrite_rejects_rows_outside_target_partitions(table, scores):
    with pytest.raises(ValueError):
        table.replace_parts(scores((7, "b", 1)), ["a"])
    assert to_sorted_rows(table.read()) == INITIAL_ROWS


def test_upsert_rejects_schema_mismatch_and_unsafe_partition_values(table, scores):
    with pytest.raises(ValueError, match="extra"):
        table.upsert(scores(INITIAL_ROWS[0]).selectExpr("*", "1 as extra"))
    with pytest.raises(ValueError, match="plain folder names"):
        table.upsert(scores((1, "a/b", 2)))
    assert to_sorted_rows(table.read()) == INITIAL_ROWS


def test_append_is_idempotent_per_batch_id(spark, tmp_path, scores):
    log_table = StoredTable(spark, LOG, str(tmp_path))
    for batch_id, row in [
        ("one", INITIAL_ROWS[0]),
        ("two", INITIAL_ROWS[1]),
        ("two", INITIAL_ROWS[1]),
        (None, INITIAL_ROWS[2]),
    ]:
        log_table.append(scores(row), batch_id)
    assert to_sorted_rows(log_table.read()) == INITIAL_ROWS
    assert log_table.has_batch("two") and not log_table.has_batch("three")


def test_only_missing_table_with_declared_schema_reads_as_empty(spark, tmp_path):
    store = StoredTable(spark, VECTOR_STORE, str(tmp_path))
    assert store.read().count() == 0
    store.replace(made_up.make_input_df(spark, VECTOR_STORE, [{"entity_id": 1}]))
    for file in tmp_path.rglob("*.parquet"):
        # Deliberately corrupted for the test.
        file.write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read().collect()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, SCORES, str(tmp_path / "never built")).read()


def test_missing_tables_are_created_with_schema_and_comments(spark, warehouse):
    warehouse.create_missing_tables()
    describe_rows = spark.sql(
        f"describe table {warehouse.name_of(RAW_TEAMS)}"
    ).collect()
    comment = "City and nickname; at most 100 characters; required"
    assert {("full_name", "string", comment)} < set(map(tuple, describe_rows))
    assert (
        spark.catalog.getTable(warehouse.name_of(RAW_TEAMS)).description
        == RAW_TEAMS.comment
    )
    warehouse.table(VECTOR_STORE).upsert(
        made_up.make_input_df(spark, VECTOR_STORE, [{"entity_id": 1}])
    )
    warehouse.create_missing_tables()
    assert warehouse.read(VECTOR_STORE).count() == 1


def test_catalog_is_synced_after_every_commit(warehouse, scores):
    mart = warehouse.table(replace(TEAM_MART, key=SCORES.key))
    unversioned_df = scores(INITIAL_ROWS[0]).drop("version")
    for df in (scores(*INITIAL_ROWS), scores((5, "b", 2), (6, "c", 2)), unversioned_df):
        mart.replace(df)
        assert read_catalog_rows(warehouse) == to_sorted_rows(df)
    for row in [(2, "a", 1), (1, "b", 1), (2, "a", 2)]:
        mart.upsert(scores(row).drop("version"))
        assert read_catalog_rows(warehouse) == to_sorted_rows(mart.read())


@pytest.mark.parametrize("stopped", ["before", "after"])
def test_catalog_update_is_atomic_when_job_is_interrupted(
    spark, warehouse, scores, monkeypatch, settings, stopped
):
    settings("spark.sql.files.maxRecordsPerFile", "1")
    old_rows = [(1, "a", 1), (2, "a", 1), (3, "b", 1)]
    mart = warehouse.table(replace(TEAM_MART, key=SCORES.key)).replace(
        scores(*old_rows)
    )
    original_sql = spark.sql

    def fail_on_first_statement(statement: str):
        if stopped == "after":
            original_sql(statement)
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_first_statement)
        mart.upsert(scores((1, "c", 2)))
    assert read_catalog_rows(warehouse) == (
        old_rows if stopped == "before" else [(1, "c", 2), *old_rows[1:]]
    )


def test_opening_warehouse_repairs_catalog(spark, warehouse, scores, monkeypatch):
    warehouse.table(TEAM_MART).replace(scores(INITIAL_ROWS[0]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "sync_catalog", stop)
        warehouse.table(TEAM_MART).replace(scores(*INITIAL_ROWS[1:]))
    assert read_catalog_rows(reopen_warehouse(warehouse)) == INITIAL_ROWS[1:]
    spark.sql(f"drop namespace {warehouse.namespaces['marts']} cascade")
    assert read_catalog_rows(reopen_warehouse(warehouse)) == INITIAL_ROWS[1:]


def test_warehouse_name_cannot_be_reused_for_different_root(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, str(tmp_path), warehouse.name)


def test_view_persists_across_sessions_and_rejects_incremental_writes(
    spark, warehouse, scores
):
    mart = warehouse.table(TEAM_MART).replace(scores(*INITIAL_ROWS))
    warehouse.declare_view(TEAM_MART, "select 7 as id")
    spark.sql(f"drop namespace {warehouse.namespaces['marts']} cascade")
    assert read_catalog_rows(reopen_warehouse(warehouse)) == [(7,)]
    with pytest.raises(ValueError, match="replaced whole"):
        mart.append(scores(INITIAL_ROWS[0]))
    mart.replace(scores(INITIAL_ROWS[0]))
    assert read_catalog_rows(warehouse) == INITIAL_ROWS[:1]


def test_conflicting_managed_table_is_never_dropped(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.name_of(TEAM_MART))
    with pytest.raises(ValueError, match="managed"):
        warehouse.declare_view(TEAM_MART, "select 7 as id")
    assert read_catalog_rows(warehouse) == [(0,), (1,), (2,)]
