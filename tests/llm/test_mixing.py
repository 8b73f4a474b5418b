"""Test water-filling against a reference implementation and source mixing against its targets."""

from collections import Counter

import pytest

from hoopmart.llm import mixing, queries
from hoopmart.session import create_small_df
from tests.llm import brute_force
from tests.llm.tables import assert_rows, stored_rows


def assert_valid_mixture(
    report: list, weights: dict, budget_ratio: float = 1.0
) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row, count in Counter(report).items():
        source_sizes[row.source] += count * row.size
        sampled_sizes[row.source] += count * row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], count * row.size)
    targets = brute_force.water_fill(
        source_sizes, weights, budget_ratio * source_sizes.total(), 3
    )
    for row in report:
        assert row.source_size == source_sizes[row.source] and 0 <= row.copies <= 3
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def uneven(spark):
    doc_counts = {"hot": 3000, "mid": 600, "small": 150, "tiny": 4, None: 30}
    rows = [
        (n, "w " * (1 + n % 17), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows.append((1, None, "blank"))
    return create_small_df(spark, rows, "doc_id long, text string, source string")


def test_standard_mix_meets_targets(spark, any_corpus):
    rows = stored_rows(any_corpus, "documents", "doc_id", "text", "source")
    sources = sorted(
        {row[2] for row in rows}, key=lambda source: (source is None, source or "")
    )
    docs_df = queries.read_table(spark, any_corpus, "documents")
    report = mixing.build_mix_report(
        docs_df.repartition(5), queries.STANDARD_MIX
    ).collect()
    assert_valid_mixture(
        report, {source: 1 + i % 3 for i, source in enumerate(sources)}
    )
    doc_sizes = Counter(
        (doc_id, len(brute_force.split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in report) == doc_sizes
    expected = [
        (r.doc_id, r.size, r.source_size, r.target, r.copies * r.size) for r in report
    ]
    assert_rows(queries.source_mix(spark, any_corpus), expected)


@pytest.mark.parametrize("share", [1.2, 10])
def test_redistributes_excess_weight_until_budget_is_met_or_sources_are_capped(
    uneven, share
):
    weights = {"hot": 1, "mid": 1, "small": 1, None: 1, "blank": 5, "absent": 9}
    config = mixing.MixConfig(mixing.fixed_weights(weights), share)
    assert_valid_mixture(
        mixing.build_mix_report(uneven, config).collect(), weights, share
    )


def test_mix_matches_reported_copies_and_depends_on_seed(uneven):
    config = mixing.MixConfig(mixing.cycling_weights(1, 2), seed=1)
    report = mixing.build_mix_report(uneven, config).collect()
    expected = [
        (r.doc_id, r.source, "mine", epoch + 1)
        for r in report
        for epoch in range(r.copies)
    ]
    docs_df = uneven.selectExpr("*", "'mine' as copies", "'replaced' as epoch")
    assert_rows(mixing.mix_sources(docs_df, config).drop("text"), expected)
    reseeded_report = mixing.build_mix_report(
        uneven, mixing.MixConfig(config.weights, seed=2)
    ).collect()
    assert Counter(reseeded_report) != Counter(report)
