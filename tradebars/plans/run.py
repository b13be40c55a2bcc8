"""Run context and concurrency helper shared by a job's writes."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def _now() -> datetime:
    now = datetime.now()
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


@dataclass(frozen=True)
class Run:
    """One execution of a job.

    A run writes to each table at most once, using its name as the idempotency key. Restarting a job
    with the same name skips completed writes and performs the rest, so a name must not be reused
    for different input.

    Attributes:
        name: Letters, digits, ``_`` and ``-``; defaults to a random UUID.
        at: The wall-clock time used as ``created_at`` for new rows.
        batch_no: The delivery batch being loaded, recorded on new facts.
    """

    name: str = field(default_factory=lambda: uuid.uuid4().hex)
    at: datetime = field(default_factory=_now)
    batch_no: int | None = None


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently and return their results. Steps must write to different tables."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
