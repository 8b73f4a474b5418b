"""Embed a DataFrame of texts with a user-supplied model, sending each distinct text only once."""

from __future__ import annotations

import time
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hoopmart.functions.vectors import from_matrix
from hoopmart.models.quota import Clock, Quota, WorkerRateLimiter, get_retry_delay
from hoopmart.operators.joins import lookup_join, measure_size_bytes
from hoopmart.operators.keys import repartition_distinct_values
from hoopmart.schemas import VECTOR_SIZE
from hoopmart.session import materialize

_RESULT_SCHEMA = pa.schema(
    {
        "summary": pa.string(),
        "embedding": pa.list_(pa.float32()),
        "attempts": pa.int64(),
        "batch_id": pa.int64(),
        "first_call": pa.float64(),
        "last_call": pa.float64(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class EmbeddingModel:
    """An embedding function with its batching, rate limit and parallelism settings.

    ``embed`` takes at most ``batch_size`` texts and returns a vector of length ``size`` for each,
    in order. Every task gets its own copy of it, so it can initialize a client lazily.
    ``model_id`` namespaces each model's vectors in the cache. ``workers`` is the number of tasks
    that call the model: by default one per core, or fewer if the quota is too low to keep them
    all busy.
    """

    model_id: str
    embed: Callable[[list[str]], Sequence[Sequence[float]]]
    size: int = VECTOR_SIZE
    batch_size: int = 50
    quota: Quota | None = None
    clock: Clock | None = None
    workers: int | None = None


class EmbeddingError(RuntimeError):
    """Raised when the model fails. ``embedded`` holds the vectors that were computed successfully."""

    def __init__(self, reason: str, embedded: DataFrame):
        super().__init__(f"the embedding model failed: {reason}")
        self.embedded = embedded


def embed_distinct(texts: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return the ``embedding`` of each distinct ``summary``, with metadata about its model call.

    The calls run eagerly and their results are checkpointed, because a lazy DataFrame would repeat
    them on every action.
    """
    spark = texts.sparkSession
    if model.quota and spark.conf.get("spark.speculation", "false").lower() == "true":
        warnings.warn(
            "speculative copies of a task can exceed the model's quota", stacklevel=2
        )
    cores = spark.sparkContext.defaultParallelism
    workers = model.workers or (min(cores, model.quota.calls) if model.quota else cores)
    distinct_texts = repartition_distinct_values(texts, "summary", workers)
    embed_fn = partial(_embed_partition, model, workers)
    results = materialize(
        distinct_texts.mapInArrow(embed_fn, from_arrow_schema(_RESULT_SCHEMA))
    )
    embedded = results.where("error is null").drop("error")
    if reason := results.selectExpr("min(error)").first()[0]:
        raise EmbeddingError(reason, embedded)
    return embedded


def embed_column(df: DataFrame, text_col: str, model: EmbeddingModel) -> DataFrame:
    """Set ``embedding`` to the vector of ``text_col``, treating null as an empty string."""
    passthrough_cols = [column for column in df.columns if column != "embedding"]
    keyed = df.selectExpr(*passthrough_cols, f"coalesce({text_col}, '') as _text")
    vectors = embed_distinct(keyed.selectExpr("_text as summary"), model)
    vector_lookup = vectors.selectExpr("summary as _text", "embedding")
    return lookup_join(
        keyed, vector_lookup, ["_text"], size=measure_size_bytes(vector_lookup)
    ).drop("_text")


def _embed_partition(
    model: EmbeddingModel, workers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Embed one partition. On failure, emit an error row and stop, preserving earlier results."""
    worker_id = TaskContext.get().partitionId()
    clock = model.clock or time
    rate_limiter = (
        WorkerRateLimiter(model.quota, worker_id, workers, clock)
        if model.quota
        else None
    )
    partition_texts = chain.from_iterable(
        batch["summary"].to_pylist() for batch in batches
    )
    for batch_index, texts in enumerate(
        map(list, batched(partition_texts, model.batch_size))
    ):
        try:
            vectors, attempt_times = _embed_with_retries(
                model, texts, clock, rate_limiter
            )
        except Exception as error:
            yield pa.RecordBatch.from_pylist([{"error": repr(error)}], _RESULT_SCHEMA)
            return
        metadata = (
            len(attempt_times),
            batch_index * workers + worker_id,
            attempt_times[0],
            attempt_times[-1],
            None,
        )
        metadata_columns = ([value] * len(texts) for value in metadata)
        yield pa.record_batch(
            [texts, from_matrix(vectors), *metadata_columns], _RESULT_SCHEMA
        )


def _embed_with_retries(
    model: EmbeddingModel,
    texts: list[str],
    clock: Clock,
    rate_limiter: WorkerRateLimiter | None,
) -> tuple[np.ndarray, list[float]]:
    """Return the validated vectors of ``texts`` and the timestamp of each attempt."""
    attempt_times: list[float] = []
    while True:
        if rate_limiter:
            rate_limiter.wait()
        attempt_times.append(clock.time())
        try:
            response = model.embed(texts)
            break
        except Exception as error:
            delay = get_retry_delay(error, refusals_before=len(attempt_times) - 1)
            if delay is None:
                raise
            clock.sleep(delay)
    vectors = np.asarray(response, dtype=np.float32)
    if vectors.shape != (len(texts), model.size) or not np.isfinite(vectors).all():
        expected = f"{len(texts)} vectors of {model.size} finite numbers"
        raise ValueError(f"expected {expected}, got shape {vectors.shape}")
    return vectors, attempt_times
