"""Persistent approximate cosine search index based on a k-means tree (Nister and Stewenius, 2006).

Each scope's distinct vectors are clustered into regions, and each region into cells. The number of
regions, of cells per region and of vectors per cell are each about the cube root of the vector
count. A query probes its nearest regions, then their nearest cells, and scores the vectors in those
cells exactly.

Probe counts are calibrated per scope against exact search, so poorly clustered vectors increase
latency rather than reduce recall. Centroids are stored as tables, and every step is a cogroup over
bounded blocks. No vectors are collected to the driver, so search scales from a few queries to a
self-join of the whole store.

A refresh assigns changed vectors to the existing centroids and upserts them. The entities and their
tree are published atomically, so an interrupted refresh does not affect search results.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.functions.vectors import is_valid_nonzero_vector, to_matrix, unit_vector
from hoopmart.operators.exact_search import MAX_SCORES_PER_BATCH
from hoopmart.operators.joins import lookup_join, measure_size_bytes
from hoopmart.operators.keys import aggregate, top_n_per_key, union_all
from hoopmart.schemas import ENTITY_KEY, INDEXED_ENTITIES
from hoopmart.session import (
    run_in_parallel,
    materialize_with_metrics,
    materialize_as_table,
)
from hoopmart.sources.tables import StoredTable

LEVELS = ("region", "cell")
TRAINING_PASSES = 2
ROWS_PER_GROUP = 5_000

# Maximum number of vectors sampled per scope to measure recall against exact search.
CALIBRATION_QUERIES = 256
# Fraction of the true nearest neighbours that each level must retain.
TARGET_RECALL = 0.985
# Calibrate on this multiple of the usual hit count to leave a safety margin.
CALIBRATION_DEPTH = 2
# Real queries fall between stored vectors, so each sample is blended with another at this weight.
QUERY_BLEND = 0.6

# Node ID = parent ID * this value + the node's index among its siblings. The root ID is 0.
_MAX_CHILDREN_PER_NODE = 1 << 24
_PARENT_KEY = ["scope", "parent"]
_VECTOR_KEY = ["scope", "vector_id"]
_TREE_TABLES = ("probes", *LEVELS)
_CALIBRATION_PARAMS = ("usual_hits", "blend", "calibration_queries")
_SIMILARITY_ORDER = "similarity desc, node"


class VectorIndex:
    """A snapshot of the vector index stored at ``path``.

    ``entities`` holds every entity with its ``embedding``, ``vector_id`` and cell ID (``parent``).
    ``centres`` holds one centroid table per level, where ``size`` is the node's entity count.
    ``probes`` holds the number of regions and cells to probe per scope. Refreshing the stored index
    does not affect an instance that is already open.
    """

    def __init__(self, spark: SparkSession, path: str):
        table = _entity_table(spark, path)
        self.entities = table.read()
        tree_folder = table.edition().properties["tree"]
        self.probes, *self.centres = (
            spark.read.parquet(f"{path}/{tree_folder}/{name}") for name in _TREE_TABLES
        )

    @property
    def vectors(self) -> DataFrame:
        """The deduplicated vectors with their cell assignments."""
        return self.entities.drop(*ENTITY_KEY).dropDuplicates(_VECTOR_KEY)

    @classmethod
    def build(
        cls,
        entities: DataFrame,
        path: str,
        usual_hits: int = 10,
        blend: float = QUERY_BLEND,
        calibration_queries: int = CALIBRATION_QUERIES,
    ) -> VectorIndex:
        """Build an index from one valid ``embedding`` per entity, replacing any index at ``path``.

        If there is a ``scope`` column, a query only matches entities in the same scope. Centroids
        are trained on all vectors, and recall is calibrated for ``usual_hits`` results per query.
        Set ``blend`` to 0 if the queries will be the stored vectors themselves.
        """
        spark = entities.sparkSession
        tree_folder = _new_tree_folder()
        calibration = dict(
            zip(_CALIBRATION_PARAMS, (usual_hits, blend, calibration_queries))
        )
        keyed_entities = materialize_as_table(_with_vector_id(entities))
        tree, assignments = _train_tree(
            _unassigned_vectors(keyed_entities), **calibration
        )
        keyed_entities = _join_cell_assignments(keyed_entities, assignments)
        _save_tree(tree, keyed_entities, f"{path}/{tree_folder}")
        _entity_table(spark, path).replace(
            keyed_entities.hint("rebalance", *_PARENT_KEY).sortWithinPartitions(
                _PARENT_KEY
            ),
            properties={"tree": tree_folder, **calibration},
        )
        return cls(spark, path)

    @classmethod
    def refresh(cls, changes: DataFrame, path: str) -> VectorIndex:
        """Upsert the embeddings in ``changes``, which must have one row per entity.

        New entities are inserted, and entities with a null ``embedding`` are deleted. A vector that
        is invalid or has the wrong dimension raises ``ValueError`` before the index is modified.

        Only files containing a changed entity are rewritten, and repeating a refresh is a no-op.
        Centroids are trained only for new scopes and are never updated, so rebuild the index once
        most vectors have been replaced or the vector count has grown severalfold.
        """
        spark = changes.sparkSession
        tree_folder = _new_tree_folder()
        table = _entity_table(spark, path)
        index = cls(spark, path)
        keyed_changes = index._checked(_with_vector_id(changes))
        join_key = [*ENTITY_KEY, *_VECTOR_KEY]
        upserts = keyed_changes.where("embedding is not null").join(
            index.entities, join_key, "left_anti"
        )
        upserts = materialize_as_table(upserts)

        vectors = materialize_as_table(_unassigned_vectors(upserts))
        tree, assignments = [index.probes, *index.centres], _assign_to_cells(
            vectors, index.centres
        )
        new_scope_vectors = lookup_join(
            vectors, index.probes.select("scope"), ["scope"], "left_anti"
        )
        if not new_scope_vectors.isEmpty():
            properties = table.edition().properties
            new_tree, new_assignments = _train_tree(
                new_scope_vectors,
                **{name: properties[name] for name in _CALIBRATION_PARAMS},
            )
            tree, assignments = list(
                map(union_all, zip(tree, new_tree))
            ), assignments.unionByName(new_assignments)
        table.upsert(
            _join_cell_assignments(upserts, assignments),
            withdraw=keyed_changes.where("embedding is null"),
            properties={"tree": tree_folder},
            before_publish=lambda entities, *_: _save_tree(
                tree, entities, f"{path}/{tree_folder}"
            ),
        )
        return cls(spark, path)

    def search(
        self,
        queries: DataFrame,
        key: Sequence[str],
        hits: int,
        effort: float = 1.0,
        group_rows: int = ROWS_PER_GROUP,
    ) -> DataFrame:
        """Return the ``hits`` nearest entities per query as ``hit_type``, ``hit_id``, ``similarity``.

        ``queries`` must have a unique ``key``, a valid ``embedding``, and a ``scope`` if the index
        is scoped. Probe counts scale with ``effort``, and with ``hits`` above ``usual_hits``. Enough
        nodes are always probed to return ``hits`` results if the scope has that many entities.
        """
        routed_queries = _with_default_scope(queries).selectExpr(
            *key, "embedding", "scope", "0L as parent"
        )
        for level, centroids in zip(LEVELS, self.centres):
            num_probes = expr(
                f"ceil({level}s * {effort}D * greatest({hits} / usual_hits, 1))"
            )
            routed_queries = routed_queries.join(
                self.probes.select("scope", num_probes.alias("probes")), "scope"
            )
            routed_queries = routed_queries.withColumn(
                "wanted", greatest("probes", lit(hits))
            )
            nearest_nodes = _find_nearest_neighbours(
                routed_queries, key, centroids, ["node", "size"], group_rows
            )
            window_sql = (
                f"over (partition by {', '.join(key)} order by {_SIMILARITY_ORDER})"
            )
            needed_sql = f"row_number() {window_sql} <= probes or sum(size) {window_sql} - size < {hits} as needed"
            nearest_nodes = nearest_nodes.selectExpr("*", needed_sql).where("needed")
            routed_queries = nearest_nodes.selectExpr(
                *key, "embedding", "scope", "node as parent"
            )
            routed_queries = materialize_as_table(routed_queries)

        candidates = lookup_join(
            self.entities,
            routed_queries.select(_PARENT_KEY).distinct(),
            _PARENT_KEY,
            "left_semi",
        )
        # Keep at most `hits` entities per vector to bound the fan-out of heavily duplicated vectors.
        vectors = aggregate(
            top_n_per_key(candidates, _VECTOR_KEY, ", ".join(ENTITY_KEY), hits),
            [*_VECTOR_KEY, "parent"],
            embedding="first(embedding)",
            owners="collect_list(struct(entity_type as hit_type, entity_id as hit_id))",
        )
        routed_queries = routed_queries.withColumn("wanted", lit(hits))
        target_columns = ["vector_id", "owners"]
        matches = _find_nearest_neighbours(
            routed_queries, key, vectors, target_columns, group_rows, keep_vector=False
        )
        matches = matches.selectExpr(*key, "similarity", "inline(owners)")
        top_hits = top_n_per_key(
            matches, key, "similarity desc, hit_type, hit_id", hits, "hit_no"
        )
        return top_hits.select(*key, "hit_no", "hit_type", "hit_id", "similarity")

    def _checked(self, changes: DataFrame) -> DataFrame:
        """Materialize and return ``changes``, raising on invalid or wrong-dimension embeddings."""
        changes, metrics = materialize_with_metrics(
            changes, size="max(array_size(embedding))"
        )
        index_dimension = self.centres[0].selectExpr("max(size(embedding))").first()[0]
        dimension = index_dimension or metrics["size"] or 0
        is_invalid = f"embedding is not null and ({is_valid_nonzero_vector('embedding', dimension)}) is not true"
        if invalid_count := changes.where(is_invalid).count():
            raise ValueError(
                f"{invalid_count} vectors are not {dimension} finite numbers with a direction"
            )
        return changes


def _entity_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, INDEXED_ENTITIES, f"{path}/entities")


def _new_tree_folder() -> str:
    return f"tree-{uuid.uuid4().hex}"


def _with_default_scope(df: DataFrame) -> DataFrame:
    return df if "scope" in df.columns else df.withColumn("scope", lit(""))


def _with_vector_id(entities: DataFrame) -> DataFrame:
    vector_id = "unhex(sha2(string(embedding), 256)) as vector_id"
    return _with_default_scope(entities).selectExpr(
        "scope", vector_id, *ENTITY_KEY, "embedding"
    )


def _unassigned_vectors(entities: DataFrame) -> DataFrame:
    return entities.dropDuplicates(_VECTOR_KEY).selectExpr(
        *_VECTOR_KEY, "embedding", "0L as parent"
    )


def _join_cell_assignments(entities: DataFrame, assignments: DataFrame) -> DataFrame:
    cells = assignments.select(*_VECTOR_KEY, "parent")
    return lookup_join(entities, cells, _VECTOR_KEY, "inner", measure_size_bytes(cells))


def _train_tree(
    vectors: DataFrame, usual_hits: int, blend: float, calibration_queries: int
) -> tuple[list[DataFrame], DataFrame]:
    """Train a tree per scope and return its tables and the vectors with their cell assignments."""
    vectors = materialize_as_table(vectors)
    centroids_by_level = []
    for depth in range(len(LEVELS)):
        centroids, vectors = _run_kmeans_per_parent(
            vectors, 1 / (len(LEVELS) + 1 - depth)
        )
        centroids_by_level.append(materialize_as_table(centroids))
    sample = _sample_calibration_queries(vectors, calibration_queries, blend)
    return [
        _calibrate_probes(sample, vectors, centroids_by_level, usual_hits),
        *centroids_by_level,
    ], vectors


def _assign_to_cells(
    vectors: DataFrame, centroids_by_level: Sequence[DataFrame]
) -> DataFrame:
    """Assign each vector to the nearest cell of its nearest region, dropping untrained scopes."""
    for centroids in centroids_by_level:
        candidates = _find_nearest_neighbours(
            vectors.withColumn("wanted", lit(1)), ["vector_id"], centroids, ["node"]
        )
        nearest = top_n_per_key(candidates, _VECTOR_KEY, _SIMILARITY_ORDER)
        vectors = materialize_as_table(
            nearest.selectExpr(*_VECTOR_KEY, "embedding", "node as parent")
        )
    return vectors


def _save_tree(tree: Sequence[DataFrame], entities: DataFrame, path: str) -> None:
    """Write the non-empty scopes and nodes of ``tree``, with each node's entity count as ``size``.

    Only the cell assignments are read from ``entities``, not the embeddings.
    """
    probes, regions, cells = tree
    node_key = ["scope", "node"]
    cell_sizes = aggregate(
        entities.selectExpr("scope", "parent as node"), node_key, size="count(1)"
    )
    cell_sizes = materialize_as_table(cell_sizes)
    cell_sizes_by_region = cell_sizes.selectExpr(
        "scope", f"node div {_MAX_CHILDREN_PER_NODE} as node", "size"
    )
    tables = (
        probes.join(cell_sizes.select("scope").distinct(), "scope"),
        regions.drop("size").join(
            aggregate(cell_sizes_by_region, node_key, size="sum(size)"), node_key
        ),
        cells.drop("size").join(cell_sizes, node_key),
    )
    folders = [f"{path}/{name}" for name in _TREE_TABLES]
    run_in_parallel(
        entities.sparkSession,
        lambda df, folder: df.write.parquet(folder),
        tables,
        folders,
    )


def _run_kmeans_per_parent(
    vectors: DataFrame, exponent: float
) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's algorithm for all parent nodes at once, with k = vector count ** ``exponent``.

    Returns the centroids of non-empty clusters with their ``size``, and the assigned vectors.
    """
    sizes = materialize_as_table(aggregate(vectors, _PARENT_KEY, size="count(1)"))
    block_counts = sizes.selectExpr(
        *_PARENT_KEY, f"ceil(size / {ROWS_PER_GROUP}) as waves", "1L as shards"
    )
    child_index = f"pmod(xxhash64(vector_id, parent), ceil(pow(size, {exponent}D)))"
    seeds = vectors.join(sizes, _PARENT_KEY).selectExpr(
        "*", f"parent * {_MAX_CHILDREN_PER_NODE} + {child_index} as node"
    )
    centroids = aggregate(
        seeds, [*_PARENT_KEY, "node"], embedding="min_by(embedding, vector_id)"
    )

    def assign_to_nearest(current_centroids: DataFrame) -> DataFrame:
        queries = vectors.withColumn("wanted", lit(1))
        return _find_nearest_sharded(
            queries,
            ["vector_id"],
            current_centroids,
            ["node"],
            block_counts,
            keep_vector=True,
        )

    normalized = array_to_vector(expr(unit_vector("embedding")))
    mean_embedding = vector_to_array(Summarizer.mean(normalized), "float32").alias(
        "embedding"
    )
    for _ in range(TRAINING_PASSES):
        centroids = (
            assign_to_nearest(centroids)
            .groupBy(*_PARENT_KEY, "node")
            .agg(mean_embedding)
        )
    centroids = materialize_as_table(centroids)
    assignments = assign_to_nearest(centroids).selectExpr(
        "scope", "vector_id", "embedding", "node as parent"
    )
    assignments = materialize_as_table(assignments)
    cluster_sizes = aggregate(
        assignments, _PARENT_KEY, size="count(1)"
    ).withColumnRenamed("parent", "node")
    return centroids.join(cluster_sizes, ["scope", "node"]), assignments


def _sample_calibration_queries(
    vectors: DataFrame, size: int, blend: float
) -> DataFrame:
    """Sample up to ``size`` queries per scope. IDs are hashes, so taking the lowest is unbiased."""
    sample = top_n_per_key(vectors, ["scope"], "vector_id", size, "trial")
    sample = sample.selectExpr("scope", "trial", f"{unit_vector('embedding')} as own")
    previous_sql = (
        "coalesce(lag(own) over (partition by scope order by trial), own) as other"
    )
    blended_sql = f"zip_with(own, other, (x, y) -> x + {blend}D * y) as embedding"
    queries = sample.selectExpr("*", previous_sql).selectExpr(
        "scope", "trial", blended_sql, "0L as parent"
    )
    return materialize_as_table(queries)


def _calibrate_probes(
    queries: DataFrame,
    vectors: DataFrame,
    centroids_by_level: Sequence[DataFrame],
    usual_hits: int,
) -> DataFrame:
    """Return the number of nodes to probe per scope and level to reach ``TARGET_RECALL``."""
    key = ["scope", "trial"]
    k = CALIBRATION_DEPTH * usual_hits
    all_vectors = vectors.withColumns(
        {"cell": col("parent"), "parent": lit(0).cast("long")}
    )
    exact_queries = queries.withColumn("wanted", lit(k))
    exact_matches = _find_nearest_neighbours(
        exact_queries, key, all_vectors, ["vector_id", "cell"], keep_vector=False
    )
    ground_truth = top_n_per_key(exact_matches, key, "similarity desc, vector_id", k)
    ground_truth = materialize_as_table(
        ground_truth.selectExpr(
            *key, "cell", f"cell div {_MAX_CHILDREN_PER_NODE} as region"
        )
    )

    probes = queries.selectExpr("scope", f"{usual_hits} as usual_hits").distinct()
    for level, centroids in zip(LEVELS, centroids_by_level):
        nearest_nodes = _find_nearest_neighbours(
            queries.withColumn("wanted", lit(_MAX_CHILDREN_PER_NODE)),
            key,
            centroids,
            ["node"],
        )
        rank_sql = f"row_number() over (partition by scope, trial order by {_SIMILARITY_ORDER}) as place"
        nearest_nodes = materialize_as_table(nearest_nodes.selectExpr("*", rank_sql))
        relevant_nodes = nearest_nodes.join(
            ground_truth.selectExpr(*key, f"{level} as node"), [*key, "node"]
        )
        probe_count_agg = {f"{level}s": f"ceil(percentile(place, {TARGET_RECALL}))"}
        probes = probes.join(
            aggregate(relevant_nodes, ["scope"], **probe_count_agg), "scope", "left"
        ).fillna(1)
        probed_nodes = nearest_nodes.join(probes, "scope").where(f"place <= {level}s")
        queries = probed_nodes.selectExpr(*key, "embedding", "node as parent")
    return probes


def _find_nearest_neighbours(
    queries: DataFrame,
    key: Sequence[str],
    targets: DataFrame,
    target_columns: Sequence[str],
    group_rows: int = ROWS_PER_GROUP,
    keep_vector: bool = True,
) -> DataFrame:
    """Join each query to its ``wanted`` nearest targets in each shard of the same parent node.

    The result includes ``target_columns``, the first of which must identify the target, and the
    cosine ``similarity``.
    """
    query_block_counts = aggregate(
        queries, _PARENT_KEY, waves=f"ceil(count(1) / {group_rows})"
    )
    target_block_counts = aggregate(
        targets, _PARENT_KEY, shards=f"ceil(count(1) / {group_rows})"
    )
    block_counts = materialize_as_table(
        query_block_counts.join(target_block_counts, _PARENT_KEY)
    )
    return _find_nearest_sharded(
        queries, key, targets, target_columns, block_counts, keep_vector
    )


def _find_nearest_sharded(
    queries: DataFrame,
    key: Sequence[str],
    targets: DataFrame,
    target_columns: Sequence[str],
    block_counts: DataFrame,
    keep_vector: bool,
) -> DataFrame:
    """Hash queries into ``waves`` blocks and targets into ``shards`` blocks, and search each pair."""
    dropped_columns = {"wanted"} if keep_vector else {"wanted", "embedding"}
    query_columns = [
        column for column in queries.columns if column not in dropped_columns
    ]
    query_blocks = queries.join(block_counts, _PARENT_KEY).selectExpr(
        *queries.columns,
        f"pmod(xxhash64({', '.join(key)}), waves) as wave",
        "explode(sequence(0L, shards - 1)) as shard",
    )
    target_blocks = targets.join(block_counts, _PARENT_KEY).selectExpr(
        "scope as target_scope",
        "parent as target_parent",
        "embedding as target",
        *target_columns,
        f"pmod(xxhash64({target_columns[0]}), shards) as target_shard",
        "explode(sequence(0L, waves - 1)) as target_wave",
    )
    group_key = [*_PARENT_KEY, "shard", "wave"]
    cogrouped = query_blocks.groupBy(group_key).cogroup(
        target_blocks.groupBy([f"target_{column}" for column in group_key])
    )
    fields = (
        queries.select(query_columns).schema.fields
        + targets.select(*target_columns).schema.fields
    )
    schema = StructType(fields).add("similarity", "double").toNullable()
    arrow_schema = to_arrow_schema(schema)
    return cogrouped.applyInArrow(
        lambda query_block, target_block: _find_nearest_in_group(
            query_block, query_columns, target_block, target_columns
        ).cast(arrow_schema),
        schema,
    )


def _find_nearest_in_group(
    queries: pa.Table,
    query_columns: Sequence[str],
    targets: pa.Table,
    target_columns: Sequence[str],
) -> pa.Table:
    k = min(queries["wanted"][0].as_py(), len(targets)) if len(queries) else 0
    indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if k:
        query_matrix = _normalize_rows(queries["embedding"])
        target_matrix = _normalize_rows(targets["target"])
        for batch in np.array_split(
            query_matrix,
            len(query_matrix) * len(target_matrix) // MAX_SCORES_PER_BATCH + 1,
        ):
            similarity = batch @ target_matrix.T
            nearest = np.argpartition(-similarity, k - 1)[:, :k]
            indices.append(nearest.ravel())
            scores.append(np.take_along_axis(similarity, nearest, 1).ravel())
    repeated_queries = queries.select(query_columns).take(
        np.repeat(np.arange(len(queries)), k)
    )
    hits = targets.select(target_columns).take(np.concatenate(indices))
    columns = [*repeated_queries.columns, *hits.columns, np.concatenate(scores)]
    return pa.table(columns, names=[*query_columns, *target_columns, "similarity"])


def _normalize_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
