"""Test suffix-array and substring deduplication against brute-force references."""

import random

import pytest
from pyspark.sql.functions import col, expr, octet_length, sha2, size

from hoopmart.llm import queries, substring_dedup, suffix_dedup
from hoopmart.operators import joins
from hoopmart.session import create_small_df
from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, read_texts

COVERED_BYTES_EXPR = "aggregate(repeats, 0, (n, span) -> n + span.stop - span.start)"


def assert_repeated_bytes(spark, texts, length):
    repeats_df = suffix_dedup.find_repeats(made_up.documents(spark, texts), length)
    retained_hash = sha2(suffix_dedup.bytes_outside_repeats(col("repeats")), 256)
    counts = octet_length("text"), expr(COVERED_BYTES_EXPR), size("repeats")
    assert_rows(
        repeats_df.select("doc_id", *counts, retained_hash),
        brute_force.repeated_bytes(texts, length),
    )


def test_repeated_bytes_match_brute_force(spark, any_corpus):
    expected = brute_force.repeated_bytes(read_texts(any_corpus))
    assert_rows(queries.repeated_bytes(spark, any_corpus), expected)


def test_repeated_passages_match_brute_force(spark, any_corpus):
    expected = brute_force.repeated_passages(read_texts(any_corpus))
    assert_rows(queries.repeated_passages(spark, any_corpus), expected)


@pytest.mark.parametrize("length", [9, 131])
def test_finds_hot_passage_with_varied_affixes_at_custom_lengths(spark, length):
    rng = random.Random(length)
    passage = "".join(rng.choices("ab", k=2 * length))

    def random_affix() -> str:
        return "".join(rng.choices("abc", k=rng.randint(5, 30)))

    num_docs = 4 * suffix_dedup.HOT_ANCHOR_PIECES
    texts = [
        (n, random_affix() + passage[n % 3 :] + random_affix()) for n in range(num_docs)
    ]
    assert_repeated_bytes(spark, texts, length)


def test_salting_hot_anchors_preserves_results(spark, monkeypatch):
    hot_key_results = []

    def spy_hot_keys(df, key):
        hot_key_results.append(joins.hot_keys(df, key))
        return hot_key_results[-1]

    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 10)
    monkeypatch.setattr(suffix_dedup, "hot_keys", spy_hot_keys)
    passage = made_up.generate_text(0, 30)
    long_text = made_up.generate_text(99, 12_000)
    texts = [
        (
            n,
            made_up.generate_text(n + 1, 4)
            + passage
            + made_up.generate_text(n + 50, 4),
        )
        for n in range(40)
    ]
    texts += [
        (40, "a" * 5000),
        (41, "b" + "a" * 170),
        (42, "ab" * 900),
        (43, long_text),
        (44, long_text[7:]),
    ]
    assert_repeated_bytes(spark, texts, 100)
    assert [result is not None for result in hot_key_results] == [True, True, True]


def test_prefix_doubling_ranks_tied_suffixes_by_first_occurrence(spark):
    body = made_up.generate_text(1, 30, "a b c").encode()[:70]
    segments = [
        (1, b"x" + body + b"y", 0),
        (1, b"z" + body + b"y", 1000),
        (2, body, 2000),
    ]
    segments_df = create_small_df(
        spark, segments, "anchor long, bytes binary, position long"
    )
    assert suffix_dedup.prefix_lengths(70) == [18, 35, 70]
    assert_rows(
        suffix_dedup.find_tied_suffixes(segments_df, 70),
        [(1, 1), (2, 2), (1001, 1), (1002, 2)],
    )


def test_byte_dedup_preserves_schema_and_character_boundaries(spark):
    shared_text = made_up.generate_text(4, 40)
    texts = [
        (1, f"é{shared_text}é"),
        (2, f"x©{shared_text}èy"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    docs_df = made_up.documents(spark, texts, clashing=True)
    deduped_df = suffix_dedup.remove_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [texts[0], (2, "xy"), (4, None), (5, "")]
    assert_rows(
        deduped_df.select("doc_id", "text", "repeats"),
        [(*row, "repeats") for row in expected],
    )


@pytest.mark.parametrize("length", [3, 12])
def test_anchors_find_repeats_at_every_alignment(spark, length):
    rng = random.Random(length)
    alphabet = "ab" if length > 3 else "abcdefghijklm"
    texts = [(n, " ".join(rng.choices(alphabet, k=n))) for n in range(70)]
    repeats_df = substring_dedup.find_repeats(made_up.documents(spark, texts), length)
    expected = [
        (row[0], row[2]) for row in brute_force.repeated_passages(texts, length)
    ]
    assert_rows(repeats_df.selectExpr("doc_id", COVERED_BYTES_EXPR), expected)


def test_word_dedup_preserves_surrounding_text_and_whitespace(spark):
    texts = [(1, "Keep\tthis\na b c d\nand  this"), (2, "a  b c\nd"), (3, None)]
    deduped_df = substring_dedup.remove_repeats(
        made_up.documents(spark, texts, clashing=True), 4
    )
    expected = [
        (1, "Keep\tthis\n\nand  this", "[{2, 6}]"),
        (2, "", "[{0, 4}]"),
        (3, None, "[]"),
    ]
    assert_rows(deduped_df.selectExpr("doc_id", "text", "string(repeats)"), expected)
