"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

This is the classifier of Wang and Manning (2012) with a logistic loss: each feature is a binary
n-gram indicator times the log ratio of the n-gram's frequency in toxic and non-toxic texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exp, explode_outer, xxhash64
from pyspark.sql.types import StructType

from hoopmart.llm import shards
from hoopmart.llm.corpus import text_bytes
from hoopmart.llm.scratch import Save, scratch_tables
from hoopmart.operators.keys import top_n_per_key

MAX_TRAINING_ROWS = 12_000
NGRAM_LENGTHS = (4, 6, 8)
# The most frequent n-grams in toxic texts are candidates; the most predictive become features.
MAX_CANDIDATE_NGRAMS = 1 << 17
NUM_FEATURES = 2048
RIDGE_PENALTY = 0.5
ROWS_PER_TASK = 2000
# Each character needs several 64-bit values here, so shards are smaller than the default.
_SHARD_BYTES = shards.SHARD_BYTES // 8


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a text's log-odds are ``bias`` plus the ``weights`` of the ``ngrams`` in it.

    Each n-gram is a 64-bit hash, and its weight is its log-count ratio times its coefficient.
    """

    lengths: Sequence[int]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    lengths: Sequence[int] = NGRAM_LENGTHS,
    num_features: int = NUM_FEATURES,
) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents with a ``toxic`` label, sampled by ``doc_id`` hash.

    Labels other than 0 and 1, or with a null id, are ignored. A document with both labels counts as
    toxic, and only one text is used per id. With fewer than two classes, the model predicts the
    smoothed fraction of toxic labels for every text, which is below 0.5 if there are no labels.
    """
    with scratch_tables(docs.sparkSession) as save:
        sample = save(_sample_training_data(docs, labels, max_rows))
        num_rows, num_toxic = sample.selectExpr(
            "count(1)", "count_if(toxic = 1)"
        ).first()
        sample = sample.repartition(num_rows // ROWS_PER_TASK + 1)
        ngrams, ratios = np.zeros(0, np.uint64), np.zeros(0)
        if 0 < num_toxic < num_rows:
            ngrams, ratios = _select_ngram_features(
                sample, lengths, num_features, num_toxic, num_rows - num_toxic
            )
        if not len(ngrams):
            prior = math.log((num_toxic + 0.5) / (num_rows - num_toxic + 1))
            return ToxicityModel(lengths, ngrams, ratios, prior)
        return _fit_ridge(
            sample, num_rows, ToxicityModel(lengths, ngrams, ratios, 0.0), save
        )


def score(model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. Null or empty texts use only the bias."""
    lengths = model.lengths
    ngrams = model.ngrams
    weights = model.weights

    def sum_ngram_weights(texts: list[bytes]) -> pa.Array:
        rows, columns = _find_ngram_occurrences(texts, lengths, ngrams)
        return pa.array(np.bincount(rows, weights[columns], len(texts)))

    log_odds = model.bias + shards.map_text_shards(
        sum_ngram_weights, "double", shard_bytes=_SHARD_BYTES
    )
    return 1 / (1 + exp(-log_odds))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.filter("toxic in (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return top_n_per_key(texts, ["doc_id"], "xxhash64(text)").drop("doc_id")


def _select_ngram_features(
    sample: DataFrame,
    lengths: Sequence[int],
    num_features: int,
    num_toxic: int,
    num_clean: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-square against the label, and their log-count ratios."""

    def extract_distinct_ngrams(texts: list[bytes]) -> pa.Array:
        hashes_per_text = (
            np.hstack([hashes for _, hashes, _ in _hash_ngrams([text], lengths)])
            for text in texts
        )
        return pa.array(
            [pc.unique(hashes.view(np.int64)).to_numpy() for hashes in hashes_per_text]
        )

    ngram = explode_outer(
        shards.map_text_shards(extract_distinct_ngrams, "array<long>")
    ).alias("ngram")
    frequent_ngrams = (
        sample.filter("toxic = 1").select(ngram).dropna().groupBy("ngram").count()
    )
    frequent_ngrams = frequent_ngrams.orderBy(desc("count"), "ngram").limit(
        MAX_CANDIDATE_NGRAMS
    )
    candidates = frequent_ngrams.toArrow()["ngram"].to_numpy().view(np.uint64)

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * len(candidates), np.int64)
        for batch in batches:
            for shard_slice in shards.split_into_shards(batch["text"], _SHARD_BYTES):
                rows, columns = _find_ngram_occurrences(
                    batch["text"][shard_slice].to_pylist(), lengths, candidates
                )
                cells = 2 * columns + batch["toxic"][shard_slice].to_numpy()[rows]
                counts += np.bincount(cells, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    labelled = sample.select(text_bytes().alias("text"), "toxic")
    contingency_table = (
        labelled.mapInArrow(count_by_label, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
    )
    cells, cell_counts = (
        column.to_numpy() for column in contingency_table.toArrow().columns
    )
    clean_counts, toxic_counts = (
        np.bincount(cells, cell_counts, 2 * len(candidates)).reshape(-1, 2).T
    )
    doc_freq = clean_counts + toxic_counts
    num_rows = num_clean + num_toxic
    chi_square = (toxic_counts * num_clean - clean_counts * num_toxic) ** 2 / (
        doc_freq * (num_rows - doc_freq + 1)
    )
    # Smooth with two pseudo-counts per n-gram, split by class prior, to shrink rare n-grams' ratios.
    ratios = np.log(
        (toxic_counts / num_toxic + 2 / num_rows)
        / (clean_counts / num_clean + 2 / num_rows)
    )
    top_indices = np.argsort(-chi_square, kind="stable")[:num_features]
    return candidates[top_indices], ratios[top_indices]


def _fit_ridge(
    sample: DataFrame, num_rows: int, nb_model: ToxicityModel, save: Save
) -> ToxicityModel:
    """Fit L2-regularized logistic regression on ``nb_model``'s n-grams, scaled by their weights."""
    lengths = nb_model.lengths
    ngrams = nb_model.ngrams
    ratios = nb_model.weights

    def vectorize(texts: list[bytes]) -> pa.Array:
        rows, columns = _find_ngram_occurrences(texts, lengths, ngrams)
        return shards.to_struct_array(
            type=np.zeros(len(texts), np.int8),
            size=np.full(len(texts), len(ngrams)),
            indices=shards.to_list_array(rows, len(texts), columns),
            values=shards.to_list_array(rows, len(texts), ratios[columns]),
        )

    # Parquet stores a sparse vector as this struct, so the table can be read back as vectors.
    sparse_features = shards.map_text_shards(
        vectorize, VectorUDT.sqlType().simpleString(), shard_bytes=_SHARD_BYTES
    )
    files = save(
        sample.select(col("toxic").cast("int"), sparse_features.alias("features"))
    ).inputFiles()
    schema = StructType().add("toxic", "integer").add("features", VectorUDT())
    training_data = sample.sparkSession.read.schema(schema).parquet(*files)
    estimator = LogisticRegression(
        labelCol="toxic",
        regParam=RIDGE_PENALTY / num_rows,
        standardization=False,
        maxIter=50,
    )
    lr_model = estimator.fit(training_data)
    return ToxicityModel(
        lengths, ngrams, ratios * lr_model.coefficients.toArray(), lr_model.intercept
    )


def _hash_ngrams(texts: list[bytes], lengths: Sequence[int]) -> Iterator[tuple]:
    """Yield each length, the n-gram hashes of the concatenated texts, and the text start offsets.

    Alphanumeric characters are lowercased; all other characters and text boundaries become spaces.
    """
    shard = shards.Shard.of_characters([b" " + text for text in texts])
    characters = shard.mapped(
        lambda c: ord(c.lower()[0] if c.isalnum() else " "), np.uint64
    )
    hashes = np.zeros(len(characters), np.uint64)
    for length in range(1, max(lengths) + 1):
        last_chars = characters[length - 1 :]
        hashes = hashes[: len(last_chars)] + last_chars
        hashes *= shards.HASH_MULTIPLIER
        if length in lengths:
            yield length, hashes, shard.bounds


def _find_ngram_occurrences(
    texts: list[bytes], lengths: Sequence[int], ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram index) pairs for the ``ngrams`` in each text."""
    # Prefilter on the leading hash bits to rule out most n-grams before the full lookup.
    prefix_bits = len(ngrams).bit_length() + 5
    prefix_filter = np.zeros(1 << prefix_bits, bool)
    prefix_filter[ngrams >> (64 - prefix_bits)] = True
    rows, columns = [], []
    for length, hashes, bounds in _hash_ngrams(texts, lengths):
        starts = np.flatnonzero(
            prefix_filter[(hashes >> (64 - prefix_bits)).view(np.int64)]
        )
        ngram_indices = (
            pc.index_in(hashes[starts], pa.array(ngrams)).fill_null(-1).to_numpy()
        )
        text_indices = shards.find_text_indices(bounds, starts)
        is_match = (ngram_indices >= 0) & (starts + length <= bounds[text_indices + 1])
        rows.append(text_indices[is_match])
        columns.append(ngram_indices[is_match])
    return shards.distinct_pairs(np.concatenate(rows), np.concatenate(columns))
