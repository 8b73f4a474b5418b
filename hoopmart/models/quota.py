"""Coordination-free rate limiting that keeps all workers combined within a model's request quota.

Time is divided into slots, one per allowed call, which are assigned to the workers round-robin.
A worker calls only at the start of one of its own slots. Slots are aligned to the shared clock,
not to a worker's start time, so the quota also holds for tasks that start late or are retried.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from typing import Protocol

TOO_MANY_REQUESTS = 429

# Backoff schedule for rate limit errors with no retry-after hint, and the margin added to a hint.
BACKOFF_SECONDS = (10, 20, 40, 80, 120)
RETRY_AFTER_MARGIN_SECONDS = 2

# Matches a status code at the start of an error message or after a keyword such as "status".
_STATUS_PATTERN = re.compile(
    r"(?:^|\b(?:status|code|error|http)\W{1,4})([0-9]{3})\b", re.IGNORECASE
)
_RETRY_AFTER_PATTERN = re.compile(
    r"retry[ _-]?(?:delay|after)\D{0,20}([0-9]+(?:\.[0-9]+)?)", re.IGNORECASE
)


class Clock(Protocol):
    """Time source in seconds, synchronized across workers. The ``time`` module implements it."""

    def time(self) -> float: ...

    def sleep(self, seconds: float) -> None: ...


class RateLimitError(Exception):
    """Raised when a call is rate limited. ``retry_after`` is the suggested delay in seconds."""

    code = TOO_MANY_REQUESTS

    def __init__(self, retry_after: float | None = None):
        super().__init__(f"{TOO_MANY_REQUESTS} too many requests")
        self.retry_after = retry_after


@dataclass(frozen=True)
class Quota:
    """Limit of ``calls`` in any window of ``seconds``. ``slack`` seconds allow for clock skew."""

    calls: int = 2
    seconds: float = 60.0
    slack: float = 0.5


class WorkerRateLimiter:
    """Restricts one of ``workers`` workers to its assigned time slots."""

    def __init__(self, quota: Quota, worker_id: int, workers: int, clock: Clock):
        slot_seconds = (quota.seconds + quota.slack) / quota.calls
        self._first = worker_id * slot_seconds
        self._period = workers * slot_seconds
        self._clock = clock
        self._last_turn = -1

    def wait(self) -> None:
        """Sleep until this worker's next unused slot."""
        now = self._clock.time()
        self._last_turn = max(
            self._last_turn + 1, math.ceil((now - self._first) / self._period)
        )
        self._clock.sleep(max(0.0, self._first + self._last_turn * self._period - now))


def get_retry_delay(error: Exception, refusals_before: int) -> float | None:
    """Return the seconds to wait before retrying a failed call, or None if it must not be retried.

    Only HTTP 429 errors are retried. Clients report the status in an attribute or in the message.
    """
    status = getattr(error, "status_code", None) or getattr(error, "code", None)
    if not str(status).isdigit() and (
        status_match := _STATUS_PATTERN.search(str(error))
    ):
        status = status_match[1]
    if str(status) != str(TOO_MANY_REQUESTS) or refusals_before >= len(BACKOFF_SECONDS):
        return None
    retry_after = getattr(error, "retry_after", None)
    if retry_after is None and (retry_match := _RETRY_AFTER_PATTERN.search(str(error))):
        retry_after = float(retry_match[1])
    return (
        BACKOFF_SECONDS[refusals_before]
        if retry_after is None
        else retry_after + RETRY_AFTER_MARGIN_SECONDS
    )
