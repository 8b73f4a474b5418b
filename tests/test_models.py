"""Test calls to embedding and chat models. All models and error messages here are fakes."""

import os
import sys
import unicodedata
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from hoopmart.models import offline
from hoopmart.models.chat import NO_HITS_ANSWER, with_answers
from hoopmart.models.configured import CHAT_MODEL_SETTING, get_chat_model
from hoopmart.models.embedding import EmbeddingError, embed_column, embed_distinct
from hoopmart.models.offline import HASHING_MODEL, VirtualClock, hashed_word_counts
from hoopmart.models.quota import (
    Quota,
    RateLimitError,
    WorkerRateLimiter,
    get_retry_delay,
)
from hoopmart.queries import embeddings, retrieval, retrieval_sql
from hoopmart.session import create_small_df
from tests.compare import run_duckdb, to_sorted_rows


def make_summaries_df(spark, count: int):
    return spark.range(count).selectExpr("concat('text ', id) as summary")


def test_texts_are_deduplicated_and_sent_in_full_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    duplicated_df = make_summaries_df(spark, 120).union(make_summaries_df(spark, 120))
    batch_sizes_df = (
        embed_distinct(duplicated_df, replace(HASHING_MODEL, workers=1))
        .groupBy("batch_id")
        .count()
    )
    assert to_sorted_rows(batch_sizes_df) == [(0, 50), (1, 50), (2, 20)]


def test_embed_column_supports_custom_dimension_and_treats_null_as_empty(spark):
    model = replace(
        HASHING_MODEL, size=3072, embed=lambda batch: hashed_word_counts(batch, 3072)
    )
    df = create_small_df(spark, [("A b",), ("b a",), (None,)], "question string")
    vectors = dict(embed_column(df, "question", model).collect())
    assert vectors["A b"] == vectors["b a"] and any(vectors["A b"])
    assert vectors[None] == [0] * 3072


@pytest.mark.parametrize(
    "reply",
    [
        np.ones((2, 64)),
        np.ones((3, 63)),
        np.full((3, 64), np.nan),
        [[1.0], [], []],
        None,
    ],
)
def test_invalid_model_response_fails_job(spark, reply):
    with pytest.raises(EmbeddingError):
        embed_distinct(
            make_summaries_df(spark, 3),
            replace(HASHING_MODEL, embed=lambda _: reply, workers=1),
        )


def test_worker_crash_is_retried_without_losing_or_duplicating_texts(spark):
    def crashing_embed(batch):
        context = TaskContext.get()
        if context.partitionId() == context.attemptNumber() == 0:
            os._exit(1)
        return hashed_word_counts(batch)

    embedded_df = embed_distinct(
        make_summaries_df(spark, 200),
        replace(HASHING_MODEL, embed=crashing_embed, workers=2),
    )
    assert to_sorted_rows(embedded_df.select("summary")) == to_sorted_rows(
        make_summaries_df(spark, 200)
    )


def test_rate_limit_errors_are_retried_up_to_five_times(spark):
    def make_rate_limited_model(num_failures: int):
        calls = []

        def embed(batch):
            calls.append(batch)
            if len(calls) <= num_failures:
                raise RateLimitError()
            return hashed_word_counts(batch)

        return replace(HASHING_MODEL, embed=embed, clock=VirtualClock(), workers=1)

    row = embed_distinct(
        make_summaries_df(spark, 1), make_rate_limited_model(5)
    ).first()
    assert (row.attempts, row.first_call, row.last_call) == (
        6,
        0,
        10 + 20 + 40 + 80 + 120,
    )
    with pytest.raises(EmbeddingError, match="429"):
        embed_distinct(make_summaries_df(spark, 1), make_rate_limited_model(6))


def test_retry_delays():
    assert [get_retry_delay(RateLimitError(), n) for n in range(6)] == [
        10,
        20,
        40,
        80,
        120,
        None,
    ]
    assert get_retry_delay(RateLimitError(retry_after=0), 3) == 2
    assert get_retry_delay(RuntimeError("429 exhausted {'retryDelay': '37s'}"), 0) == 39
    assert get_retry_delay(RuntimeError("500 while reading text 14290"), 0) is None
    assert get_retry_delay(RuntimeError("400: text 429 is too long"), 0) is None
    assert get_retry_delay(RuntimeError("text 429 is too long"), 0) is None
    assert get_retry_delay(RuntimeError("Error code: 429 - slow down"), 0) == 10


def test_late_or_restarted_workers_stay_within_quota():
    quota, call_times = Quota(calls=3, seconds=10), []
    for worker, start in [(0, 0.0), (1, 4.2), (2, 17.0), (3, 0.1), (1, 400.0)]:
        clock = VirtualClock(start)
        limiter = WorkerRateLimiter(quota, worker, 4, clock)
        for _ in range(20):
            limiter.wait()
            call_times.append(clock.time())
    call_times.sort()
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[3:])) >= 10
    )


def test_quota_is_enforced_across_all_workers(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = embeddings.embed_with_quota(spark, str(data_dir)).collect()
    pending = run_duckdb(data_dir, "select distinct summary from pending_summaries")
    assert sorted((row.summary,) for row in rows) == to_sorted_rows(pending)
    assert all(
        row.embedding == hashed_word_counts([row.summary])[0].tolist() for row in rows
    )
    batches = {
        (row.batch_id, row.attempts, row.first_call, row.last_call) for row in rows
    }
    assert len(batches) == len({row.batch_id for row in rows}) > 2
    assert all(
        attempts == 2 and last >= first + 10 for _, attempts, first, last in batches
    )
    call_times = sorted(time for batch in batches for time in batch[2:])
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[2:])) >= 60
    )


def test_offline_tokenizer_matches_only_unicode_letters_and_numbers():
    characters = list(map(chr, range(sys.maxunicode + 1)))
    alphanumeric = [c for c in characters if unicodedata.category(c)[0] in "LN"]
    assert [
        c for c in characters if offline._TOKEN_PATTERN.fullmatch(c)
    ] == alphanumeric


def test_each_distinct_prompt_is_sent_once_as_user_message_with_token_limit(spark):
    call_count = spark.sparkContext.accumulator(0)

    def chat(messages, max_tokens):
        call_count.add(1)
        return f"{messages} {max_tokens}"

    answers_df = with_answers(
        create_small_df(spark, [("p",), ("p",), (None,)], "prompt string"), chat
    )
    expected = "[{'role': 'user', 'content': 'p'}] 1024"
    for _ in range(2):
        assert to_sorted_rows(answers_df) == [
            (None, NO_HITS_ANSWER),
            ("p", expected),
            ("p", expected),
        ]
    assert call_count.value == 1


def test_configured_model_answers_every_question_from_its_hits(spark, sample_tables):
    rows = retrieval.generate_answers(spark, str(sample_tables)).collect()
    questions = run_duckdb(sample_tables, "select question_id, question from questions")
    assert sorted(row[:2] for row in rows) == to_sorted_rows(questions)
    hits = (
        run_duckdb(sample_tables, retrieval_sql.COSINE_TOP_K)
        .sort_by("hit_no")
        .to_pylist()
    )
    for row in rows:
        assert row.model == "hoopmart.models.offline:quote_best_match"
        if question_hits := [
            hit for hit in hits if hit["question_id"] == row.question_id
        ]:
            assert (row.best_type, row.best_id) == (
                question_hits[0]["entity_type"],
                question_hits[0]["entity_id"],
            )
            assert any(
                " ".join(hit["summary"].split()) in row.answer for hit in question_hits
            )
        else:
            assert (row.answer, row.best_id) == (NO_HITS_ANSWER, None)


def test_chat_model_is_configurable_per_session(spark, settings):
    assert get_chat_model(spark) is offline.quote_best_match
    settings(CHAT_MODEL_SETTING, "builtins:format")
    assert get_chat_model(spark) is format
