"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Plain Parquet has no MERGE, and overwriting a directory deletes its rows before the new ones are
durable. These tables therefore use a write-then-publish pattern: Spark writes the changed rows to
a new directory, then a small manifest lists the current directories. Readers see the previous
snapshot until that manifest exists. Nothing is overwritten or deleted, and a DataFrame stays
pinned to the snapshot it was read from. Each table assumes a single writer at a time.

Rows are partitioned by the table's ``part``, usually the season, and by the ``batch`` that wrote
them. Upserts are copy-on-write: only files containing a matching key are rewritten, and the
manifest marks the originals as retired. When a small upsert rewrites many rows, the output is
clustered by date or key so that later corrections touch fewer files. A bulk upsert shuffles only
the keys and the rows with conflicting keys.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from hoopmart.operators.joins import fits_broadcast, total_bytes_expr
from hoopmart.operators.keys import aggregate, merge_by_key
from hoopmart.operators.sieve import BloomFilter
from hoopmart.schemas import TableSpec, to_ddl
from hoopmart.session import (
    materialize_with_metrics,
    new_scratch_path,
    create_small_df,
    unsorted_writes,
)
from hoopmart.sources.folders import Folder

FULL_BUILD_BATCH = "full"
SORTED_ROWS_PER_TASK = 400_000
_MANIFEST_DIR = "_published"
_RELATIVE_PATH_TEMPLATE = "substring_index({}, '/', -4)"
_RELATIVE_PATH_EXPR = _RELATIVE_PATH_TEMPLATE.format("_metadata.file_path")

# Called with the full post-upsert contents of the changed parts, the names of those parts, and the
# incoming rows together with the existing rows they may replace.
BeforePublishHook = Callable[[DataFrame, Collection[str], DataFrame], None]


class Partition(NamedTuple):
    """The partition directory that a single write produced for one part and batch."""

    write: str
    part: str
    batch: str

    @property
    def folder(self) -> str:
        return f"{self.write}/part={self.part}/batch={self.batch}"


@dataclass(frozen=True)
class Snapshot:
    """A published version of a table: the files in ``partitions`` that are not ``retired``.

    ``properties`` holds table-level metadata. If ``query`` is set, the table name resolves to that
    query, like a view, instead of to the stored rows.
    """

    number: int = 0
    schema: StructType | None = None
    partitions: frozenset[Partition] = frozenset()
    retired: frozenset[str] = frozenset()
    properties: Mapping[str, str | float] = field(default_factory=dict)
    query: str | None = None

    @property
    def is_live(self) -> str:
        """SQL predicate that excludes retired files. Spark prunes them before reading any data."""
        return f"not {_file_filter_expr(self.retired)}"


class StoredTable:
    """A table declared by ``spec`` and stored under ``path``."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path.rstrip("/")
        self._notes = Folder(spark, f"{self.path}/{_MANIFEST_DIR}")

    def edition(self) -> Snapshot:
        """Return the current snapshot, which is number 0 before the first write."""
        manifest_name = self._notes.last_name("[0-9]*.json")
        if not manifest_name:
            return Snapshot()
        manifest = json.loads(self._notes.read_text(manifest_name))
        decoded = {
            "schema": manifest["schema"] and StructType.fromJson(manifest["schema"]),
            "partitions": frozenset(
                Partition(*fields) for fields in manifest["partitions"]
            ),
            "retired": frozenset(manifest.get("retired", ())),
        }
        return Snapshot(**(manifest | decoded))

    def exists(self) -> bool:
        return self.edition().schema is not None

    def has_batch(self, batch: str) -> bool:
        """Return whether the current snapshot contains rows from ``batch``."""
        return any(partition.batch == batch for partition in self.edition().partitions)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``parts``.

        A table that has a declared schema but was never written is read as empty. Any other read
        failure is raised rather than treated as an empty table.
        """
        snapshot = self.edition()
        if snapshot.schema is None:
            if not self.spec.fields:
                raise FileNotFoundError(
                    f"{self.spec.name} has not been built in {self.path}"
                )
            snapshot = Snapshot(schema=self._declared_schema())
        return self._scan(
            snapshot, lambda partition: parts is None or partition.part in parts
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``. Only files containing a match are read in full."""
        snapshot, (keys_df, range_filter, _) = self.edition(), _prepare_key_filter(
            keys_df
        )
        stored_df = self._scan_files(
            snapshot, self._files_holding(snapshot, keys_df, range_filter)
        )
        return stored_df.join(keys_df, keys_df.columns, "left_semi")

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.edition().number:
            self._publish(Snapshot(schema=self._declared_schema()))

    def replace(
        self,
        df: DataFrame,
        properties: Mapping[str, str | float] | None = None,
        check: Callable[[], None] | None = None,
    ) -> StoredTable:
        """Overwrite the whole table with ``df``.

        ``check`` runs between writing and publishing. If it raises, the table is unchanged.
        """
        snapshot_number = self.edition().number
        new_partitions = self._write(df, FULL_BUILD_BATCH)
        if check:
            check()
        self._publish(
            Snapshot(
                snapshot_number, df.schema, new_partitions, properties=properties or {}
            )
        )
        return self

    def replace_parts(self, df: DataFrame, parts: Collection[str]) -> None:
        """Overwrite ``parts`` with ``df``, leaving all other parts unchanged."""
        snapshot = self._edition_to_extend(df)
        new_partitions = self._write(df, FULL_BUILD_BATCH)
        if any(partition.part not in parts for partition in new_partitions):
            raise ValueError(
                f"rows of {self.spec.name} lie outside the parts to be replaced"
            )
        retained = {
            partition
            for partition in snapshot.partitions
            if partition.part not in parts
        }
        self._publish(replace(snapshot, partitions=new_partitions | retained))

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df`` without rewriting existing rows. Idempotent for a named ``batch``."""
        snapshot = self._edition_to_extend(df)
        new_partitions = self._write(df, batch or snapshot.number + 1)
        retained = {
            partition for partition in snapshot.partitions if partition.batch != batch
        }
        self._publish(replace(snapshot, partitions=new_partitions | retained))

    def upsert(
        self,
        source_df: DataFrame,
        *,
        version: str | None = None,
        withdraw: DataFrame | None = None,
        properties: Mapping[str, str | float] | None = None,
        before_publish: BeforePublishHook | None = None,
    ) -> None:
        """Update or insert the rows of ``source_df``, which must have one row per key.

        Only files containing a matching key are rewritten, even if the new row belongs to another
        partition. Nothing is written if there are no rows.

        With ``version``, an existing row is kept if it has a greater value in that column. Without
        it, keys in ``withdraw`` are deleted unless they are also in ``source_df``.
        ``before_publish`` can update derived tables first; if it raises, the upsert is not
        committed and can be retried.
        """
        snapshot = self._edition_to_extend(source_df)
        key_cols = list(self.spec.key)
        touched_df = None
        matched_files = set()
        batch = snapshot.number + 1
        if snapshot.partitions:
            source_df, key_stats = materialize_with_metrics(
                source_df, **_key_stats_exprs(source_df.select(key_cols))
            )
            touched_df = source_df
            keys_df = source_df.select(key_cols)
            source_count = key_stats["count"]
            if withdraw is not None:
                keys_df = keys_df.union(withdraw.select(key_cols))
                key_stats = None
            keys_df, range_filter, can_broadcast = _prepare_key_filter(
                keys_df, key_stats
            )
            if can_broadcast:
                matched_files = self._files_holding(snapshot, keys_df, range_filter)
                merge_fn = partial(self._merge_few, source_count)
            else:
                matched_keys_df, key_stats, matched_files = self._stored_among(
                    snapshot, keys_df, range_filter
                )
                keys_df = _prepare_key_filter(matched_keys_df, key_stats)[0]
                merge_fn = partial(self._merge_many, BloomFilter.of(matched_keys_df))
            if not matched_files and not source_count:
                return
        if matched_files:
            target_df = self._scan_files(snapshot, matched_files)
            touched_df = touched_df.unionByName(
                target_df.join(keys_df, key_cols, "left_semi")
            )
            new_partitions = merge_fn(target_df, source_df, keys_df, version, batch)
        else:
            new_partitions = self._write(source_df, batch)
        extended_snapshot = replace(
            snapshot, partitions=new_partitions | snapshot.partitions
        )
        next_snapshot = self._retire(extended_snapshot, matched_files)
        if before_publish:
            matched_dirs = set(map(_parent_dir, matched_files))
            changed_parts = {
                p.part
                for p in extended_snapshot.partitions
                if p in new_partitions or p.folder in matched_dirs
            }
            changed_parts_df = self._scan(
                next_snapshot, lambda partition: partition.part in changed_parts
            )
            before_publish(
                changed_parts_df,
                changed_parts,
                changed_parts_df if touched_df is None else touched_df,
            )
        self._publish(
            replace(
                next_snapshot, properties={**snapshot.properties, **(properties or {})}
            )
        )

    def compact(self) -> None:
        """Compact each part that spans several directories into one, to keep the manifest small.

        This discards batch names, so let an interrupted stream finish its batch first.
        """
        snapshot = self.edition()
        dir_counts = Counter(partition.part for partition in snapshot.partitions)
        fragmented_parts = {part for part, count in dir_counts.items() if count > 1}
        if fragmented_parts:
            df = self.read(fragmented_parts)
            new_partitions = self._write(df, FULL_BUILD_BATCH, rewritten=df.count())
            retained = {
                p for p in snapshot.partitions if p.part not in fragmented_parts
            }
            self._publish(replace(snapshot, partitions=new_partitions | retained))

    def unused_folders(self) -> list[str]:
        """List directories from superseded or aborted writes, safe to delete while no job runs."""
        unreferenced = self._find_partitions("data-*") - self.edition().partitions
        return sorted(f"{self.path}/{partition.folder}" for partition in unreferenced)

    def _declared_schema(self) -> StructType:
        return StructType.fromDDL(to_ddl(*self.spec.fields, *self.spec.stamps))

    def _edition_to_extend(self, df: DataFrame) -> Snapshot:
        snapshot = self.edition()
        stored_dtypes = {
            (column.name, column.dataType.simpleString())
            for column in snapshot.schema or ()
        }
        if stored_dtypes and (schema_diff := stored_dtypes ^ set(df.dtypes)):
            raise ValueError(
                f"rebuild {self.spec.name} to change its columns: {sorted(schema_diff)}"
            )
        if snapshot.query:
            raise ValueError(
                f"{self.spec.name} stands for a query and can only be replaced whole"
            )
        return replace(snapshot, schema=snapshot.schema or df.schema)

    def _scan(
        self, snapshot: Snapshot, partition_filter: Callable[[Partition], bool]
    ) -> DataFrame:
        paths = sorted(
            f"{self.path}/{p.folder}"
            for p in snapshot.partitions
            if partition_filter(p)
        )
        if not paths:
            return create_small_df(self.spark, [], snapshot.schema.toNullable().toDDL())
        return (
            self.spark.read.schema(snapshot.schema)
            .parquet(*paths)
            .filter(snapshot.is_live)
        )

    def _scan_files(self, snapshot: Snapshot, files: set[str]) -> DataFrame:
        partition_dirs = set(map(_parent_dir, files))
        df = self._scan(snapshot, lambda partition: partition.folder in partition_dirs)
        return df.filter(_file_filter_expr(files))

    def _files_holding(
        self, snapshot: Snapshot, keys_df: DataFrame, range_filter: Column
    ) -> set[str]:
        """Find files with a matching key, reading only key columns within ``range_filter``."""
        if not snapshot.partitions:
            return set()
        stored_df = self._scan(snapshot, lambda _: True).filter(range_filter)
        key_files_df = stored_df.selectExpr(
            *keys_df.columns, f"{_RELATIVE_PATH_EXPR} as file"
        )
        matched_files_df = (
            key_files_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file")
            .distinct()
        )
        return {row.file for row in matched_files_df.collect()}

    def _stored_among(
        self, snapshot: Snapshot, keys_df: DataFrame, range_filter: Column
    ) -> tuple[DataFrame, dict, set[str]]:
        """Return the keys of a large ``keys_df`` that exist, their statistics, and their files.

        File paths are longer than keys, so only their hashes are shuffled.
        """
        stored_df = self._scan(snapshot, lambda _: True).filter(range_filter)
        key_files_df = stored_df.selectExpr(
            *keys_df.columns, f"xxhash64({_RELATIVE_PATH_EXPR}) as _file"
        )
        matched_keys_df = key_files_df.join(keys_df, keys_df.columns, "left_semi")
        matched_keys_df, key_stats = materialize_with_metrics(
            matched_keys_df, **_key_stats_exprs(keys_df)
        )
        paths_df = create_small_df(
            matched_keys_df.sparkSession, zip(stored_df.inputFiles()), "path string"
        )
        files_df = paths_df.selectExpr(
            f"{_RELATIVE_PATH_TEMPLATE.format('path')} as file"
        )
        matched_files_df = files_df.join(
            matched_keys_df.select("_file").distinct(), expr("xxhash64(file) = _file")
        )
        return (
            matched_keys_df.drop("_file"),
            key_stats,
            {row.file for row in matched_files_df.collect()},
        )

    def _merge_few(
        self,
        source_count: int,
        target_df: DataFrame,
        source_df: DataFrame,
        keys_df: DataFrame,
        version: str | None,
        batch: int,
    ) -> frozenset[Partition]:
        """Merge a small upsert, clustering the output only if target rows outnumber source rows."""
        merged_df = merge_by_key(target_df, source_df, keys_df, version)
        target_count = target_df.count()
        return self._write(
            merged_df, batch, target_count if target_count > source_count else None
        )

    def _merge_many(
        self,
        bloom_filter: BloomFilter,
        target_df: DataFrame,
        source_df: DataFrame,
        keys_df: DataFrame,
        version: str | None,
        batch: int,
    ) -> frozenset[Partition]:
        """Merge a bulk upsert, using a Bloom filter so non-conflicting rows skip the shuffle join.

        An upsert this large touches most files regardless of layout, so nothing is clustered.
        """
        candidates_df, passthrough_df = bloom_filter.split(target_df)
        if version:
            source_df, inserts_df = bloom_filter.split(source_df)
            passthrough_df = passthrough_df.unionByName(inserts_df)
        return self._write(
            passthrough_df.unionByName(
                merge_by_key(candidates_df, source_df, keys_df, version)
            ),
            batch,
        )

    def _retire(self, snapshot: Snapshot, files: set[str]) -> Snapshot:
        """Return ``snapshot`` with ``files`` retired, dropping partitions with no live files."""
        retired = snapshot.retired | files
        table_dir = Folder(self.spark, self.path)
        retired_counts = Counter(map(_parent_dir, retired))

        def is_fully_retired(partition_dir: str) -> bool:
            pattern = f"{partition_dir}/*.parquet"
            return table_dir.count(pattern) <= retired_counts[
                partition_dir
            ] and retired.issuperset(table_dir.glob(pattern))

        retired_dirs = set(filter(is_fully_retired, set(map(_parent_dir, files))))
        retained = frozenset(
            p for p in snapshot.partitions if p.folder not in retired_dirs
        )
        return replace(snapshot, partitions=retained, retired=retired)

    def _write(
        self, df: DataFrame, batch: str | int, rewritten: int | None = None
    ) -> frozenset[Partition]:
        """Write ``df`` to a new directory, clustering it if a ``rewritten`` row count is given."""
        part_col = expr(f"coalesce(string({self.spec.part}), 'unknown')")
        df = df.withColumns({"part": part_col, "batch": lit(str(batch))})
        if rewritten:
            sort_cols = ["part", *self.spec.changed_together, *self.spec.key]
            df = _range_partition_and_sort(df, sort_cols, rewritten)
        write_dir = f"data-{uuid.uuid4().hex}"
        with unsorted_writes(df.sparkSession):
            df.write.partitionBy("part", "batch").parquet(f"{self.path}/{write_dir}")
        new_partitions = self._find_partitions(write_dir)
        if not all(
            re.fullmatch(r"[\w.-]+", p.part + p.batch, re.ASCII) for p in new_partitions
        ):
            raise ValueError(
                f"parts and batches of {self.spec.name} need plain folder names"
            )
        return new_partitions

    def _find_partitions(self, write_dir_glob: str) -> frozenset[Partition]:
        partition_dirs = Folder(self.spark, self.path).glob(
            f"{write_dir_glob}/part=*/batch=*"
        )
        partition_values = (
            (segment.split("=")[-1] for segment in path.split("/"))
            for path in partition_dirs
        )
        return frozenset(Partition(*values) for values in partition_values)

    def _publish(self, snapshot: Snapshot) -> None:
        """Commit ``snapshot``, which still has its parent's number, as the next table version."""
        partition_dirs = {partition.folder for partition in snapshot.partitions}
        manifest = vars(snapshot) | {
            "number": snapshot.number + 1,
            "schema": snapshot.schema and snapshot.schema.toNullable().jsonValue(),
            "partitions": sorted(snapshot.partitions),
            "retired": sorted(
                file for file in snapshot.retired if _parent_dir(file) in partition_dirs
            ),
        }
        self._notes.create_text(f"{manifest['number']:010d}.json", json.dumps(manifest))


def create_scratch_table(spark: SparkSession, spec: TableSpec) -> StoredTable:
    """Return a new, unwritten table in the shared scratch space, outside any catalog."""
    return StoredTable(spark, spec, new_scratch_path(spark, spec.name))


def _range_partition_and_sort(
    df: DataFrame, sort_cols: list[str], row_count: int
) -> DataFrame:
    """Range-partition about ``row_count`` rows so that each partition can be sorted in memory.

    By default, Spark would size the partitions by their compressed bytes.
    """
    num_partitions = math.ceil(row_count / SORTED_ROWS_PER_TASK)
    partition_args = (
        [num_partitions]
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else []
    )
    return df.repartitionByRange(*partition_args, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def _key_stats_exprs(keys_df: DataFrame) -> dict[str, str]:
    """Build SQL aggregates for the key count, byte size, and min/max of the first key column."""
    first_col = keys_df.columns[0]
    bound_exprs = {
        "lowest": f"string(min({first_col}))",
        "highest": f"string(max({first_col}))",
    }
    return {"count": "count(1)", "size": total_bytes_expr(keys_df), **bound_exprs}


def _prepare_key_filter(
    keys_df: DataFrame, key_stats: dict | None = None
) -> tuple[DataFrame, Column, bool]:
    """Return the hinted keys, a range filter on their first column, and whether they are broadcast.

    ``keys_df`` is scanned only if ``key_stats`` was not already collected when it was written.

    Large key sets use a sort-merge join, which can spill to disk. Without the hint, Spark would
    estimate their size from compressed bytes and might broadcast them.
    """
    first_field = keys_df.schema[0]
    key_stats = (
        key_stats
        or aggregate(keys_df, [], **_key_stats_exprs(keys_df)).first().asDict()
    )
    min_key, max_key = (
        lit(key_stats[bound]).cast(first_field.dataType)
        for bound in ("lowest", "highest")
    )
    range_filter = col(first_field.name).between(min_key, max_key)
    can_broadcast = fits_broadcast(key_stats["size"])
    return (
        broadcast(keys_df) if can_broadcast else keys_df.hint("merge"),
        range_filter,
        can_broadcast,
    )


def _file_filter_expr(files: Collection[str]) -> str:
    return (
        f"{_RELATIVE_PATH_EXPR} in ({', '.join(map(repr, sorted(files)))})"
        if files
        else "false"
    )


def _parent_dir(file: str) -> str:
    return file.rpartition("/")[0]
