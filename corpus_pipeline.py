"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is written to shared storage as Parquet and read back, so losing an executor never causes a
completed stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hoopmart.llm import decontamination, mixing, quality_rules, simhash, suffix_dedup
from hoopmart.llm.queries import STANDARD_MIX, read_table
from hoopmart.llm.scratch import scratch_tables, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of at least 100 bytes that occur earlier, and drop documents left empty."""
    deduped_df = suffix_dedup.remove_repeats(docs, min_bytes=100)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with benchmark passages reaches 5%."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_overlap(docs, benchmark_df).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies get an ``epoch``."""
    return mixing.mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents`` in ``sf_dir``. Empty input yields no rows."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
