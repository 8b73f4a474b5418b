"""Source mixing to target weights using capped water-filling.

A word budget is allocated by weight. A source whose allocation exceeds the epoch limit is capped,
and the excess is redistributed to the others until no source is above its cap (Chung et al.,
2023). Each source is then repeated for its full epochs, and the remaining fractional epoch is
filled by sampling whole documents in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hoopmart.llm.corpus import NON_WHITESPACE_PATTERN, text, words
from hoopmart.llm.scratch import Save, scratch_tables, materialize
from hoopmart.operators.joins import join_null_safe, lookup_join, measure_size_bytes
from hoopmart.operators.sequences import OrderedGroups
from hoopmart.session import get_shuffle_partitions, create_small_df

type Weights = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. The
    budget is ``share`` times the corpus word count. The allocation falls short of it only if every
    source with a positive weight is capped at ``max_epochs``.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return join_null_safe(
            sources_df, broadcast(weights_df), ["source"], "left"
        ).fillna(0, "weight")

    return add_weights


def cycling_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        single_group_df = sources_df.withColumn("everything", lit(0))
        ordered_sources = OrderedGroups(
            single_group_df, ["everything"], ["isnull(source)", "source"]
        )
        weight = lit([float(weight) for weight in weights])[
            (col("place") - 1) % len(weights)
        ]
        return ordered_sources.numbered("place").select(
            *sources_df.columns, weight.alias("weight")
        )

    return add_weights


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample ``docs`` to the target mix, numbering each row's copies from 1 in ``epoch``."""
    df = docs.drop("epoch").select(
        struct("*").alias("row"),
        "source",
        _sampling_hash(config),
        text().rlike(NON_WHITESPACE_PATTERN).alias("worded"),
    )
    df = _with_copy_counts(df, _compute_doc_sizes(docs, config), config).filter(
        "copies > 0"
    )
    return df.select("row.*", explode(sequence(lit(1), "copies")).alias("epoch"))


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts, and each source ends up within half a document of its target. A null
    source is treated as its own source, texts without words get no copies, and duplicate rows are
    sampled together. The result depends on the seed, but not on row order or partitioning.
    """
    sizes_df = _compute_doc_sizes(docs, config)
    report_df = _with_copy_counts(
        sizes_df.withColumn("worded", col("size") > 0), sizes_df, config
    )
    return report_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def allocate_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its ``weight`` times the water-filling level, up to its cap."""
    weight = col("weight")
    cap = (max_epochs * col("source_size")).cast("double")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", least(weight * level, cap))
        level = max(level, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", text()).alias("draw")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.size(words(text())).cast("long").alias("size")
    return materialize(docs.select("doc_id", "source", size, _sampling_hash(config)))


def _with_copy_counts(
    df: DataFrame, sizes_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Join ``df`` to the per-source sampling plan and add each row's number of ``copies``."""
    with scratch_tables(df.sparkSession) as save:
        sources_df = config.weights(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets_df = allocate_targets(save(sources_df), config.share, config.max_epochs)
        targets_df = targets_df.selectExpr(
            "*", "floor(try_divide(target, source_size)) as epochs"
        )
        remainders_df = targets_df.selectExpr(
            "source", "greatest(target - epochs * source_size, 0) as rest"
        )
        plan_df = materialize(
            join_null_safe(
                targets_df,
                _find_sampling_cutoffs(sizes_df, remainders_df, save),
                ["source"],
                "left",
            )
        )
    in_partial_epoch = "draw < last_draw or (draw = last_draw and takes_last)"
    copies_expr = f"if(worded, epochs + if({in_partial_epoch}, 1, 0), 0) as copies"
    return lookup_join(
        df, plan_df, ["source"], size=measure_size_bytes(plan_df)
    ).selectExpr("*", copies_expr)


def _find_sampling_cutoffs(
    sizes_df: DataFrame, remainders_df: DataFrame, save: Save
) -> DataFrame:
    """Find the hash (``last_draw``) at which each source's running word count crosses ``rest``.

    To avoid sorting an entire source, word counts are summed in narrow hash buckets, and only the
    bucket containing the cutoff is sorted. The document at the cutoff is included if more than
    half of it fits.
    """
    bucket_bits = get_shuffle_partitions(sizes_df.sparkSession).bit_length()
    bucketed_df = sizes_df.withColumn("band", shiftright("draw", 64 - bucket_bits))

    def filter_to_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")
        return df.withColumn("rest", col("rest") - preceding_size).filter(
            "rest >= 0 and rest < size"
        )

    buckets_df = bucketed_df.groupBy("source", "band").agg(F.sum("size").alias("size"))
    buckets_df = save(
        filter_to_cutoff(
            join_null_safe(buckets_df, remainders_df, ["source"]), "band"
        ).drop("size")
    )
    candidates_df = lookup_join(
        bucketed_df,
        buckets_df,
        ["source", "band"],
        "inner",
        measure_size_bytes(buckets_df),
    )
    by_hash_df = candidates_df.groupBy("source", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    cutoffs_df = filter_to_cutoff(by_hash_df, "draw")
    return cutoffs_df.selectExpr(
        "source", "draw as last_draw", "2 * rest > size as takes_last"
    )
