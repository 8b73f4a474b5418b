"""Format conversations as training windows that fit a token budget.

Windows contain whole turns and are chosen using prefix sums of per-turn token counts. Every window
starts with the conversation's system turn and a limited amount of history. The loss mask covers
only assistant text that is new in the window, so each response is trained on exactly once.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.llm import chat_template
from hoopmart.llm.corpus import text
from hoopmart.llm.scratch import materialize
from hoopmart.llm.spans import SPANS_SCHEMA
from hoopmart.operators.joins import lookup_join, measure_size_bytes
from hoopmart.operators.keys import aggregate
from hoopmart.operators.sequences import OrderedGroups

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Standard byte-level BPE pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Windows never cross segment boundaries, so a task needs only one segment at a time.
SEGMENT_TURNS = 512
# Encode text in chunks of this many characters, because BPE is quadratic in word length.
_ENCODE_CHUNK_CHARS = 1 << 14

WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated int, text string, "
    f"loss_spans {SPANS_SCHEMA}, token_ids array<int>, loss_token_spans {SPANS_SCHEMA}, over_budget boolean"
)


@dataclass(frozen=True)
class WindowBudget:
    """The token limit of a window, and the turn and token limits of its repeated history."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256


@dataclass(frozen=True)
class _Turn:
    position: int
    role: str
    parts: list[str]
    token_ids: list[list[int]]

    @property
    def tokens(self) -> int:
        return sum(map(len, self.token_ids))


def load_tokenizer(path: str | Path | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file, by default ``DEFAULT_VOCABULARY`` in $TOKENIZER_DIR.

    The chat template markers are appended to the vocabulary as special tokens.
    """
    path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {
        marker: len(ranks) + i for i, marker in enumerate(chat_template.MARKERS)
    }
    return tiktoken.Encoding(
        path.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def format_windows(
    conversations_df: DataFrame,
    tokenizer: tiktoken.Encoding,
    budget: WindowBudget = WindowBudget(),
    learn_stop: bool = False,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build training windows from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``text``, ``token_ids`` and a loss mask, given as ``loss_spans`` (code point
    offsets) and ``loss_token_spans`` (token offsets). With ``learn_stop``, the mask includes each
    response's closing marker. The first ``n_repeated`` turns appeared in an earlier window, and
    ``first_turn`` is the 1-based position of the first new turn. Turns are never truncated or
    dropped: one that does not fit with the system turn gets its own window, flagged
    ``over_budget``.

    Rows are ordered by turn, nulls last, then by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. A system turn is repeated in every window only if it is the first turn. Other
    columns are not read.
    """
    if not 0 <= budget.history_turns < segment_turns or segment_turns < 2:
        raise ValueError("a segment needs two turns, and more than the history")
    broadcast_tokenizer = conversations_df.sparkSession.sparkContext.broadcast(
        tokenizer
    )
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))

    def build_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (
            segment.as_py() for batch in batches for segment in batch.to_struct_array()
        )
        rows = (
            row
            for s in segments
            for row in _build_windows(s, broadcast_tokenizer.value, budget, learn_stop)
        )
        for chunk in batched(rows, 256):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    segments_df = _segment_conversations(
        conversations_df, segment_turns, budget.history_turns
    )
    return segments_df.mapInArrow(build_window_batches, WINDOW_SCHEMA)


def compute_window_bounds(
    token_counts: Sequence[int],
    first_new_index: int,
    available_tokens: int,
    budget: WindowBudget,
) -> Iterator[tuple[int, int, int]]:
    """Split turns into windows and yield each window's ``(history_start, start, stop)`` indices."""
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new_index
    while start < len(token_counts):
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - token_counts[start])
        )
        history_start = max(
            start - budget.history_turns,
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield history_start, start, stop
        start = stop


def _segment_conversations(
    conversations_df: DataFrame, size: int, history_turns: int
) -> DataFrame:
    """Return one row per segment of ``size`` turns, including its history and the system turn.

    Only multi-segment conversations need their turns numbered across tasks. They are identified
    from the ids alone, so the text of all other conversations is shuffled only once.
    """
    role = coalesce("role", lit("")).alias("role")
    turns_df = conversations_df.select("conv_id", "turn", role, text().alias("text"))
    turn_counts_df = aggregate(turns_df, ["conv_id"], turns="count(1)")
    long_ids_df = materialize(turn_counts_df.where(f"turns > {size}").select("conv_id"))
    long_ids_bytes = measure_size_bytes(long_ids_df)
    if not long_ids_bytes:
        return _build_single_segments(turns_df)
    short_df, long_df = (
        lookup_join(turns_df, long_ids_df, ["conv_id"], how, long_ids_bytes)
        for how in ("anti", "semi")
    )
    return _build_single_segments(short_df).unionByName(
        _build_multi_segments(long_df, size, history_turns)
    )


def _build_single_segments(df: DataFrame) -> DataFrame:
    sorted_expr = "sort_array(collect_list(struct(isnull(turn), turn, role, text)))"
    turns_expr = f"transform({sorted_expr}, (said, i) -> struct(i + 1L as position, said.role, said.text))"
    return aggregate(df, ["conv_id"], first_turn="1L", turns=turns_expr)


def _build_multi_segments(df: DataFrame, size: int, history_turns: int) -> DataFrame:
    df = df.withColumn("arrival", monotonically_increasing_id())
    order_by = ["isnull(turn)", "turn", "role", "text", "arrival"]
    df = OrderedGroups(df, ["conv_id"], order_by).numbered("position")
    entry_expr = "struct(position, role, text)"
    segment_expr = f"(position - 1) div {size}"
    explode_expr = f"explode(sequence({segment_expr}, (position - 1 + {history_turns}) div {size})) as segment"
    turns_df = df.selectExpr("conv_id", f"{entry_expr} as entry", explode_expr)
    system_turn_expr = f"max(if(position = 1 and role = 'system', {entry_expr}, null))"
    system_turns_df = (
        aggregate(
            df,
            ["conv_id"],
            entry=system_turn_expr,
            later_segments=f"max({segment_expr})",
        )
        .where("entry is not null and later_segments > 0")
        .selectExpr(
            "conv_id", "entry", "explode(sequence(1L, later_segments)) as segment"
        )
    )
    first_turn = (col("segment") * size + 1).alias("first_turn")
    segments = turns_df.unionByName(system_turns_df).groupBy("conv_id", first_turn)
    return segments.agg(sort_array(collect_list("entry")).alias("turns"))


def _build_windows(
    segment: dict, tokenizer: tiktoken.Encoding, budget: WindowBudget, learn_stop: bool
) -> Iterator[dict]:
    def tokenize_turn(turn: dict) -> _Turn:
        parts = chat_template.format_turn_parts(turn["role"], turn["text"])
        token_ids = [_encode(part, tokenizer) for part in parts]
        return _Turn(turn["position"], turn["role"], parts, token_ids)

    bos_turn = _Turn(
        0, "", [chat_template.BOS_TOKEN], [_encode(chat_template.BOS_TOKEN, tokenizer)]
    )
    turns = list(map(tokenize_turn, segment["turns"]))
    system_turns = (
        [turns.pop(0)] if (turns[0].position, turns[0].role) == (1, "system") else []
    )
    first_new_index = sum(turn.position < segment["first_turn"] for turn in turns)
    available_tokens = budget.tokens - sum(
        turn.tokens for turn in [bos_turn, *system_turns]
    )
    is_first_segment = segment["first_turn"] == 1
    bounds = compute_window_bounds(
        [turn.tokens for turn in turns], first_new_index, available_tokens, budget
    )
    for history_start, start, stop in (
        [(0, 0, 0)] if is_first_segment and not turns else bounds
    ):
        is_first_window = is_first_segment and start == 0
        window = _render_window(
            [bos_turn, *system_turns, *turns[history_start:start]],
            turns[start:stop],
            learn_stop,
        )
        yield window | {
            "conv_id": segment["conv_id"],
            "first_turn": 1 if is_first_window else turns[start].position,
            "n_repeated": (
                0 if is_first_window else len(system_turns) + start - history_start
            ),
            "over_budget": len(window["token_ids"]) > budget.tokens,
        }


def _encode(part: str, tokenizer: tiktoken.Encoding) -> list[int]:
    if part in chat_template.MARKERS:
        return [tokenizer.encode_single_token(part)]
    token_ids = []
    for start in range(0, len(part), _ENCODE_CHUNK_CHARS):
        token_ids += tokenizer.encode_ordinary(
            part[start : start + _ENCODE_CHUNK_CHARS]
        )
    return token_ids


def _render_window(
    context_turns: list[_Turn], new_turns: list[_Turn], learn_stop: bool
) -> dict:
    """Render a window. The loss mask covers only the assistant responses in ``new_turns``."""
    parts, token_ids, loss_part_ranges = [], [], []
    for i, turn in enumerate(context_turns + new_turns):
        parts += turn.parts
        token_ids += turn.token_ids
        if turn.role == "assistant" and i >= len(context_turns):
            loss_part_ranges.append(
                (len(parts) - 2, len(parts) if learn_stop else len(parts) - 1)
            )

    def compute_loss_spans(sequences: Sequence[Sequence]) -> list[tuple[int, int]]:
        offsets = [0, *accumulate(map(len, sequences))]
        return [(offsets[start], offsets[stop]) for start, stop in loss_part_ranges]

    return {
        "text": "".join(parts),
        "loss_spans": compute_loss_spans(parts),
        "token_ids": [token for part in token_ids for token in part],
        "loss_token_spans": compute_loss_spans(token_ids),
    }
