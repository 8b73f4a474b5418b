"""Reconstruct conversations from their training windows to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.llm.chat_template import parse_turns, unescape

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute one row of counts and digests per conversation from its windows' text and loss masks.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text covered by the loss mask. Hashing is order-dependent,
    so a conversation's windows stream through a single task, which holds one batch at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def build_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            window.as_py() for batch in batches for window in batch.to_struct_array()
        )
        conversations = groupby(rows, lambda window: window["conv_id"])
        for chunk in batched(
            (_digest_conversation(*conversation) for conversation in conversations),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    projected_df = windows_df.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(build_digest_batches, DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            loss_text = unescape(window["text"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
