"""Report queries that each apply one operator to a full table in a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic) and ``conversations`` (conv_id, turn, role, text). Transformed texts are
reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2, size

from hoopmart.llm import (
    chat,
    chat_audit,
    corpus,
    decontamination,
    language,
    licenses,
    mixing,
    quality_rules,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)

STANDARD_MIX = mixing.MixConfig(
    mixing.cycling_weights(1, 2, 3), share=1.0, max_epochs=3
)
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row is in the 20% held out from training. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing 100-byte windows that also occur earlier."""
    return suffix_dedup.find_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(corpus.text()).cast("long").alias("n_bytes"),
        _total_span_length("repeats").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(suffix_dedup.bytes_outside_repeats(col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, and whether it fails a base rule or passes all rules."""
    report_df = quality_rules.assess_quality(_read_texts(spark, data_dir))
    metrics = {name: col(name) for name in quality_rules.REPORTED_METRICS}
    base_failed = quality_rules.first_failed_rule(
        quality_rules.BASE_RULES, metrics
    ).isNotNull()
    return report_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license phrase matches and all detected licenses."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) as n_base",
        "array_min(places.word) as first_word",
        "array_max(places.word) as last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') as base_labels",
        "array_join(labels, ',') as labels",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 13-grams and the matched items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    overlap_df = decontamination.find_overlap(
        _read_texts(spark, data_dir), benchmark_df
    ).by_document()
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) as n_hit",
        "bigint(size(items)) as n_items",
        "sha2(array_join(items, ','), 256) as items_sha256",
        "contaminated",
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` as training windows and report digests of the recovered content."""
    return chat_audit.compute_conversation_digests(
        chat.format_windows(conversations, chat.load_tokenizer())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word contribution to the standard mix, and its source's target."""
    report_df = mixing.build_mix_report(
        read_table(spark, data_dir, "documents"), STANDARD_MIX
    )
    return report_df.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size as taken"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its transitive near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn("fingerprint", corpus.to_hex64(col("fingerprint")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.train(docs.filter(~held_out()))
    )
    score = col("lang_score").alias("score")
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", score
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing 35-word windows that also occur elsewhere."""
    deduplicated_df = substring_dedup.remove_repeats(_read_texts(spark, data_dir))
    remaining_words = corpus.words(corpus.text()).alias("kept")
    return deduplicated_df.select(
        "doc_id", remaining_words, _total_span_length("repeats").alias("n_removed")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed as n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) as kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the holdout set."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scores_df = docs.select(
        "doc_id", held_out().alias("held_out"), toxicity.score(model).alias("score")
    )
    return scores_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _total_span_length(spans_col: str) -> Column:
    return expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"
    )
