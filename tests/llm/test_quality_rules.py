"""Test the quality filter's metrics, rule ordering and short-circuit evaluation."""

from pyspark.sql.functions import col, expr

from hoopmart.llm import quality_rules, queries
from hoopmart.llm.quality_rules import RuleEstimate, QualityRule
from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, read_texts


def test_metrics_and_filter_results_match_brute_force(spark, any_corpus):
    expected = brute_force.document_quality(read_texts(any_corpus))
    assert_rows(queries.document_quality(spark, any_corpus), expected)

    docs_df = queries.read_table(spark, any_corpus, "documents")
    filtered_df = quality_rules.filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id"), [row[:1] for row in expected if row[-1]])


def test_filter_results_agree_with_labels(spark, sample_tables):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    quality_df = queries.document_quality(spark, sample_tables).filter(
        "not base_failed"
    )
    by_label = quality_df.join(labels_df, "doc_id").groupBy("quality")
    pass_rates = dict(by_label.agg(expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_rules_are_ordered_by_rejections_per_cost():
    rule_stats = {
        "idle": (0, 1),
        "slow": (0.5, 1000),
        "sharp": (0.1, 10),
        "idle_slow": (0, 9),
    }
    estimates = [
        RuleEstimate(QualityRule(name, None), *stats)
        for name, stats in rule_stats.items()
    ]
    ordered_names = [rule.name for rule in quality_rules.order_rules(estimates)]
    assert ordered_names == ["sharp", "slow", "idle", "idle_slow"]


def test_profiling_estimates_cost_and_selectivity(spark):
    texts = [(n, made_up.generate_text(n, 5 if n < 10 else 2000)) for n in range(40)]
    length_estimate, repetition_estimate = quality_rules.profile_rules(
        made_up.documents(spark, texts), quality_rules.BASE_RULES
    )
    assert (length_estimate.rejected_share, repetition_estimate.rejected_share) == (
        0.25,
        0,
    )
    assert repetition_estimate.nanoseconds > 5 * length_estimate.nanoseconds


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        QualityRule("all", lambda m: m["id"] >= 0),
        QualityRule("fails", lambda m: 1 / m["id"] > 0),
    ]
    failed_rule = quality_rules.first_failed_rule(rules, {"id": col("id")})
    assert spark.range(1).select(failed_rule).first()[0] == "all"


def test_filter_runs_in_one_pass_without_python_udfs_or_shuffles(spark, sample_tables):
    filtered_df = quality_rules.filter_by_quality(
        queries.read_table(spark, sample_tables, "documents")
    )
    for df in (filtered_df, queries.document_quality(spark, sample_tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "Exchange", "ExistingRDD")
        )
