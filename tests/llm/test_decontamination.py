"""Tests for suffix-array benchmark decontamination, checked against a brute-force reference."""

import numpy as np

from hoopmart.llm import decontamination, queries
from hoopmart.session import create_small_df
from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, stored_rows, read_texts


def expected_overlap(data_dir) -> list[tuple]:
    items = stored_rows(data_dir, "benchmark", "item_id", "text")
    return brute_force.benchmark_overlap(read_texts(data_dir), items)


def test_overlap_matches_brute_force(spark, any_corpus):
    assert_rows(
        queries.benchmark_overlap(spark, any_corpus), expected_overlap(any_corpus)
    )


def test_small_benchmark_blocks_remove_same_documents(spark, awkward_corpus):
    docs_df, benchmark_df = (
        queries.read_table(spark, awkward_corpus, n) for n in ("documents", "benchmark")
    )
    overlap = decontamination.find_overlap(docs_df, benchmark_df, block_bytes=150)
    expected = expected_overlap(awkward_corpus)
    assert len(overlap.found) > 2
    counts_df = overlap.by_document().selectExpr(
        "doc_id", "n_words", "size(hit_words)", "size(items)"
    )
    assert_rows(counts_df, [row[:4] for row in expected])
    clean_df = overlap.clean_documents()
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows(clean_df.select("doc_id"), [row[:1] for row in expected if not row[-1]])


def test_suffix_array_is_sorted():
    tokens = np.append(np.random.default_rng(0).choice(3, 3000, p=[0.02, 0.88, 0.1]), 0)
    suffix_array = decontamination.build_suffix_array(tokens)
    token_list = tokens.tolist()
    suffixes = [
        token_list[start : token_list.index(0, start)] for start in suffix_array
    ]
    assert sorted(suffix_array) == np.flatnonzero(
        tokens
    ).tolist() and suffixes == sorted(suffixes)


def test_longest_matches_have_correct_offsets_and_are_maximal(spark):
    doc_words = {n: made_up.generate_text(n, 60, "a b").split() for n in range(30)}
    item_words = {
        str(n): made_up.generate_text(50 + n, 25, "a b").split() + doc_words[n][:n]
        for n in range(20)
    }
    docs_df = made_up.documents(
        spark, [(n, " ".join(words)) for n, words in doc_words.items()]
    )
    rows = [(item_id, " ".join(words)) for item_id, words in item_words.items()]
    benchmark_df = create_small_df(
        spark, [*rows, ("unseen", "zebra")], "item_id string, text string"
    )
    matches = (
        decontamination.find_overlap(docs_df, benchmark_df).longest_matches().collect()
    )
    assert {match.item_id for match in matches} == item_words.keys()
    for item_id, length, doc_id, doc_offset, item_offset in matches:
        assert (
            doc_words[doc_id][doc_offset:][:length]
            == item_words[item_id][item_offset:][:length]
        )
        longer_ngrams = brute_force.sliding_windows(item_words[item_id], length + 1)
        for words in doc_words.values():
            assert not any(
                window in longer_ngrams
                for window in brute_force.sliding_windows(words, length + 1)
            )
