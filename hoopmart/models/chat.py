"""Batch inference over a DataFrame of prompts with a user-supplied chat model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from hoopmart.operators.joins import lookup_join, measure_size_bytes
from hoopmart.operators.keys import repartition_distinct_values
from hoopmart.session import materialize

MAX_ANSWER_TOKENS = 1024
NO_HITS_ANSWER = (
    "No embeddings found. Refresh the vector store, or rephrase the question."
)

# Takes the conversation messages and the maximum output tokens; returns the response text.
ChatModel = Callable[[list[dict[str, str]], int], str]


def with_answers(
    prompts_df: DataFrame, chat_model: ChatModel, max_tokens: int = MAX_ANSWER_TOKENS
) -> DataFrame:
    """Add the model's ``answer`` to each ``prompt``, or ``NO_HITS_ANSWER`` if the prompt is null.

    Each distinct prompt is sent once, as a single user message. The calls run eagerly and their
    results are checkpointed, so reusing the result does not call the model again.
    """

    def generate_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prompts = batch["prompt"].to_pylist()
            answers = [
                chat_model([{"role": "user", "content": text}], max_tokens)
                for text in prompts
            ]
            if not all(isinstance(answer, str) for answer in answers):
                raise TypeError("the chat model must reply with text")
            yield batch.append_column("answer", pa.array(answers, pa.string()))

    prompts_df = materialize(prompts_df)
    workers = prompts_df.sparkSession.sparkContext.defaultParallelism
    distinct_prompts = repartition_distinct_values(
        prompts_df.filter("prompt is not null"), "prompt", workers
    )
    responses = materialize(
        distinct_prompts.mapInArrow(generate_answers, "prompt string, answer string")
    )
    answer = coalesce("answer", lit(NO_HITS_ANSWER)).alias("answer")
    joined = lookup_join(
        prompts_df, responses, ["prompt"], size=measure_size_bytes(responses)
    )
    return joined.select(*prompts_df.columns, answer)
