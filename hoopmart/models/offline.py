"""Deterministic stubs for hosted models, for offline use and dry runs.

They exercise the whole data flow, but measure word overlap rather than semantic similarity.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np

from hoopmart.models.embedding import EmbeddingModel
from hoopmart.models.quota import RateLimitError
from hoopmart.schemas import VECTOR_SIZE

# Matches a run of Unicode letters and numbers.
_TOKEN_PATTERN = re.compile(r"[^\W_]+")

EmbedFn = Callable[[list[str]], Sequence[Sequence[float]]]


def hashed_word_counts(texts: list[str], size: int = VECTOR_SIZE) -> np.ndarray:
    """Apply feature hashing (Weinberger et al., 2009): a word's MD5 sets its index and sign."""
    vectors = np.zeros((len(texts), size), np.float32)
    for vector, text in zip(vectors, texts):
        words = _TOKEN_PATTERN.findall(text.lower())
        digests = b"".join(hashlib.md5(word.encode()).digest()[:4] for word in words)
        sign_bits, positions = np.divmod(
            np.frombuffer(digests, ">u4").astype(np.int64), size
        )
        vector += np.bincount(positions, 1 - 2 * (sign_bits % 2), size)
    return vectors


HASHING_MODEL = EmbeddingModel("embed-v2", hashed_word_counts)


def quote_best_match(messages: list[dict[str, str]], max_tokens: int) -> str:
    """Stub chat model that quotes the context entry sharing the most words with the question."""
    preamble, _, context = messages[-1]["content"].rpartition("\n\nContext:\n")
    question_tokens = set(
        _TOKEN_PATTERN.findall(preamble.partition("Question:")[2].lower())
    )
    entries = context.removesuffix("\n\nAnswer:").split("\n\n")
    best_match = max(
        entries,
        key=lambda entry: len(
            question_tokens & set(_TOKEN_PATTERN.findall(entry.lower()))
        ),
    )
    return " ".join(["Closest", "match:", *best_match.split()][:max_tokens])


@dataclass
class VirtualClock:
    """Fake clock that starts at 0 and never blocks, for estimating run time under a quota."""

    now: float = 0.0

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


@dataclass
class RateLimitedOnceModel:
    """Stub model that rate-limits each batch once, with no retry-after hint, then embeds it."""

    embed: EmbedFn
    _refused: list[str] = field(default_factory=list)

    def __call__(self, texts: list[str]) -> Sequence[Sequence[float]]:
        if texts != self._refused:
            self._refused = texts
            raise RateLimitError()
        return self.embed(texts)


@dataclass
class CreditLimitedModel:
    """Stub model that serves ``calls`` requests per worker and then fails permanently."""

    embed: EmbedFn
    calls: int

    def __call__(self, texts: list[str]) -> Sequence[Sequence[float]]:
        if not self.calls:
            raise RuntimeError("the allowance of the model is used up")
        self.calls -= 1
        return self.embed(texts)
