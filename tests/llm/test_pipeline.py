"""Test each corpus pipeline stage against a brute-force reference run on that stage's input."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from hoopmart.llm import queries
from hoopmart.llm.scratch import SHUFFLE_CLEANUP_CONF, scratch_tables, materialize
from hoopmart.session import get_checkpoint_dir
from tests.llm import brute_force
from tests.llm.tables import stored_rows, read_texts


@pytest.mark.parametrize("corpus", ["sample_tables", "awkward_corpus"])
def test_each_stage_matches_brute_force(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    input_dtypes = docs_df.dtypes
    rows_by_stage = [read_texts(corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(corpus_dir)))
        rows_by_stage.append(
            list(map(tuple, docs_df.select("doc_id", "text").collect()))
        )
    raw, filtered, near_deduped, exact_deduped, decontaminated, mixed = rows_by_stage

    quality_results = brute_force.document_quality(raw)
    assert Counter(filtered) == Counter(
        row for row, result in zip(raw, quality_results) if result[-1]
    )

    canonical_ids = {
        canonical_id for *_, canonical_id in brute_force.near_duplicates(filtered)
    }
    assert {doc_id for doc_id, _ in near_deduped} == canonical_ids and len(
        set(near_deduped)
    ) == len(near_deduped)

    repeats = brute_force.repeated_bytes(near_deduped)
    assert {row for row, stats in zip(near_deduped, repeats) if not stats[2]} <= set(
        exact_deduped
    )
    expected_bytes = sum(size - removed for _, size, removed, *_ in repeats)
    partial_char_bytes = expected_bytes - sum(
        len(text.encode()) for _, text in exact_deduped
    )
    assert 0 <= partial_char_bytes <= 6 * sum(stats[3] for stats in repeats)

    benchmark_items = stored_rows(corpus_dir, "benchmark", "item_id", "text")
    overlap = brute_force.benchmark_overlap(exact_deduped, benchmark_items)
    assert Counter(decontaminated) == Counter(
        row for row, stats in zip(exact_deduped, overlap) if not stats[-1]
    )

    assert set(mixed) <= set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_empty_corpus_returns_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, str(empty_corpus)).collect() == []


def test_scratch_tables_cleans_up_only_its_own_data_on_failure(spark):
    materialized_df = materialize(spark.range(3))
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.glob("steps-*"))
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as save:
        assert (
            save(materialized_df).count() == 3
            and set(checkpoint_dir.glob("steps-*")) > existing_dirs
        )
        raise ZeroDivisionError
    assert set(checkpoint_dir.glob("steps-*")) == existing_dirs
    assert (
        materialized_df.count() == 3
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
    )
