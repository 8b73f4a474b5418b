"""Quality rules evaluated as a short-circuit cascade of native Spark SQL expressions.

The rules follow Rae et al. (2021). Each is profiled on a sample, and they are then evaluated in
descending order of rejection rate per unit cost (Hellerstein and Stonebraker, 1993). The order
affects the cost per document and which rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    expr,
    get,
    inline_outer,
    isnull,
    java_method,
    least,
    length,
    lit,
    percentile_approx,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hoopmart.llm.corpus import NON_WHITESPACE_PATTERN, let, text, words

SAMPLE_ROWS = 2000
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

type Measures = Mapping[str, Column]


@dataclass(frozen=True)
class QualityRule:
    """A named predicate on a text's :func:`measures` that is true if the text is rejected."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and evaluation time per text, measured on a sample."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float


BASE_RULES = (
    QualityRule("few_words", lambda m: m["n_words"] < 10),
    QualityRule(
        "repeated_words", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
    QualityRule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule. A metric is computed only if its rule is evaluated.

    A null or empty text fails the minimum word count. Rows are evaluated independently, so
    duplicates are either all kept or all dropped.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, sample_rows))
    return docs.filter(
        _apply_to_metrics(lambda m: first_failed_rule(ordered_rules, m)).isNull()
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``REPORTED_METRICS`` and quality filter result.

    ``kept`` is whether :func:`filter_by_quality` keeps the row, and ``rejected_by`` is the first
    rule it failed.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, sample_rows))

    def build_assessment(lazy_metrics: Measures) -> Column:
        def with_rejected_by(computed: Column) -> Column:
            metrics = {
                **lazy_metrics,
                **{name: computed[name] for name in REPORTED_METRICS},
            }
            return computed.withField(
                "rejected_by", first_failed_rule(ordered_rules, metrics)
            )

        return let(
            struct(*(lazy_metrics[name].alias(name) for name in REPORTED_METRICS)),
            with_rejected_by,
        )

    report_df = docs.select(
        "doc_id", inline_outer(array(_apply_to_metrics(build_assessment)))
    )
    return report_df.withColumn("kept", isnull("rejected_by"))


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Measure each rule's rejection rate and evaluation time on about ``sample_rows`` rows."""

    def nano_time(name: str) -> Column:
        return (
            java_method(lit("java.lang.System"), lit("nanoTime"))
            .cast("long")
            .alias(name)
        )

    def time_rules(metrics: Measures) -> Column:
        rejected_flags = (
            rule.rejects(metrics).cast("int").alias("rejected") for rule in rules
        )
        return array(
            *(
                struct(nano_time("began"), flag, nano_time("ended"))
                for flag in rejected_flags
            )
        )

    if not rules:
        return []
    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    timings_df = sample_df.select(
        posexplode_outer(_apply_to_metrics(time_rules)).alias("number", "trial")
    )
    # Use the median so garbage collection pauses do not distort the timings.
    stats_df = timings_df.groupBy("number").agg(
        avg("trial.rejected"), percentile_approx(expr("trial.ended - trial.began"), 0.5)
    )
    stats_by_rule = {
        rule_idx: (rate or 0.0, cost) for rule_idx, rate, cost in stats_df.collect()
    }
    return [
        RuleEstimate(rule, *stats_by_rule.get(rule_idx, (0.0, 0)))
        for rule_idx, rule in enumerate(rules)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by descending rejection rate per nanosecond, breaking ties by lowest cost."""
    ranked = sorted(
        estimates,
        key=lambda e: (-e.rejected_share / max(e.nanoseconds, 1), e.nanoseconds),
    )
    return [estimate.rule for estimate in ranked]


def first_failed_rule(rules: Sequence[QualityRule], metrics: Measures) -> Column:
    """Return the name of the first failed rule, or null. Later rules are not evaluated."""
    failed_names = (when(rule.rejects(metrics), rule.name) for rule in rules)
    return coalesce(*failed_names, lit(None).cast("string"))


def measures(text_col: Column, words_col: Column) -> Measures:
    """Build the metrics used by rules. Lengths are in code points, and blank lines are ignored."""
    lines = F.filter(
        split(text_col, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": regexp_count(text_col, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text_col, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(words_col),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _apply_to_metrics(func: Callable[[Measures], Column]) -> Column:
    return let(words(text()), lambda words_col: func(measures(text(), words_col)))


def _count_repeated_words(words_col: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting truncated hashes, each packed with its position, eliminates most n-grams cheaply. The
    remaining candidates are sorted by their text, so the count is exact and takes O(n log n) time
    for any input.
    """

    def ngram_at(start: Column) -> Column:
        return F.slice(words_col, start, REPEAT_WINDOW)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(ngram_at(start)), 32) + start

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(ngram_at(start), " ").alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    num_ngrams = size(words_col) - REPEAT_WINDOW + 1
    entries = transform(sequence(lit(1), num_ngrams), pack_hash_and_start)
    candidates = _filter_duplicate_entries(entries, lambda entry: shiftright(entry, 32))
    duplicates = _filter_duplicate_entries(
        transform(candidates, unpack_ngram), lambda entry: entry.words
    )
    return when(
        num_ngrams > 1, let(sort_array(duplicates.start), count_covered_words)
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``entries`` with a duplicate ``key``, which must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key = key(get(sorted_entries, i - 1))
            next_key = key(get(sorted_entries, i + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_adjacent_duplicates)
